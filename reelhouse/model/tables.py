"""Schema definitions for all input and stored tables."""

from collections.abc import Iterable

from reelhouse.model.feeds import CHANNELS, COMMENTS, FEEDS, VIDEOS, Feed
from reelhouse.sources.store import Table

_LINEAGE = "batch_at timestamp_ntz, batch_id string, source_file string, loaded_at timestamp_ntz"
_RUN_COUNTERS = "records_processed bigint, records_inserted bigint, records_updated bigint, records_rejected bigint"


def _raw_columns_ddl(feed: Feed) -> str:
    return ", ".join(f"{source} string" for source in feed.sources)


def _clean_columns_ddl(feed: Feed) -> str:
    typed_ddl = ", ".join(
        f"{field.name} {field.kind.data_type}" for field in feed.fields
    )
    return f"{typed_ddl}, batch_at timestamp_ntz, batch_id string, cleansed_at timestamp_ntz"


def _checked_columns_ddl(feed: Feed) -> str:
    raw_ddl = ", ".join(f"raw_{column} string" for column in feed.columns)
    return f"""{_clean_columns_ddl(feed)}, {raw_ddl}, row_no bigint, source_file string, loaded_at timestamp_ntz,
    broken_rules array<struct<column_name: string, rule_type: string>>, reject_reason string"""


# Inputs: logs of feed records, feed files, run events and high-water marks.

FEED_LOG = {
    feed: Table(
        name, f"row_no bigint, batch_at timestamp_ntz, {_raw_columns_ddl(feed)}"
    )
    for feed, name in {
        CHANNELS: "channel_feed",
        VIDEOS: "video_feed",
        COMMENTS: "comment_feed",
    }.items()
}
FEED_FILES = Table(
    "feed_files",
    "file_id bigint, batch_at timestamp_ntz, file_name string, csv_text string",
)
RUN_EVENTS = Table(
    "run_events",
    f"""event_id bigint, run_id string, event_type string, event_at timestamp_ntz, job_name string,
    batch_type string, {_RUN_COUNTERS}, error_message string, stack_trace string""",
)
LOAD_WATERMARKS = Table("load_marks", "feed string, last_loaded timestamp_ntz")

# Star schema written by an external loader: channel versions, videos and facts.

IMPORTED_STAR = (
    Table(
        "imported_channels",
        """row_no bigint, channel_sk bigint, channel_id string, version int, effective_start timestamp_ntz,
        effective_end timestamp_ntz, is_current boolean""",
    ),
    Table("imported_videos", "row_no bigint, video_sk bigint, video_id string"),
    Table(
        "imported_facts",
        "row_no bigint, fact_key bigint, video_sk bigint, channel_sk bigint, batch_at timestamp_ntz",
    ),
)

# Bronze layer: all source values as raw strings, stored by batch.

BRONZE = {
    feed: Table(
        f"bronze_{feed.name}", f"{_raw_columns_ddl(feed)}, row_no bigint, {_LINEAGE}"
    )
    for feed in FEEDS
}
FILE_RECORDS = {
    feed: Table(
        f"bronze_file_{feed.name}",
        f"{_raw_columns_ddl(feed)}, file_id bigint, record_no bigint, {_LINEAGE}",
    )
    for feed in FEEDS
}
REFUSED_FILES = Table("refused_files", f"file_id bigint, status string, {_LINEAGE}")

# Silver layer: validation results for each batch's rows, and the current row for each key.

CHECKED = {
    feed: Table(f"checked_{feed.name}", _checked_columns_ddl(feed)) for feed in FEEDS
}
SILVER = {
    feed: Table(f"silver_{feed.name}", _clean_columns_ddl(feed)) for feed in FEEDS
}

# Gold layer: the star schema and its marts.

CLOSED_VERSIONS = "closed"
DIM_CHANNELS = Table(
    "dim_channels",
    """channel_sk bigint, channel_id string, version int, name string, keywords string, tags string,
    effective_start timestamp_ntz, effective_end timestamp_ntz, is_current boolean,
    created_at timestamp_ntz, updated_at timestamp_ntz""",
    serial="channel_sk",
    part=f"if(is_current, 'current', '{CLOSED_VERSIONS}')",
)
DIM_VIDEOS = Table(
    "dim_videos",
    """video_sk bigint, video_id string, title string, description string, category_id string,
    is_live_content boolean, channel_id string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    serial="video_sk",
)
FACT_VIDEO_STATS = Table(
    "fact_video_stats",
    """fact_key bigint, video_sk bigint, channel_sk bigint, video_id string, batch_at timestamp_ntz,
    channel_id string, channel_version int, views_count bigint, likes_count bigint, dislikes_count bigint,
    comments_count bigint, engagement_rate decimal(10,4), virtual_revenue decimal(15,2),
    grab_date timestamp_ntz, batch_id string""",
    serial="fact_key",
)
CHANNEL_MART = Table(
    "mart_channel_performance",
    """channel_id string, channel_name string, total_videos int, total_views bigint, total_likes bigint,
    total_dislikes bigint, total_comments bigint, estimated_revenue decimal(15,2),
    average_engagement_rate decimal(10,4), updated_at timestamp_ntz""",
)
CATEGORY_MART = Table(
    "mart_category_insights",
    """category_id string, total_videos int, total_views bigint, total_likes bigint,
    average_length decimal(12,2), top_video_title string, updated_at timestamp_ntz""",
)
KPI_MART = Table(
    "mart_kpi_summary",
    """kpi_id int, total_channels bigint, total_videos bigint, total_views bigint, total_likes bigint,
    total_comments bigint, total_virtual_revenue decimal(15,2), overall_engagement_rate decimal(10,4),
    updated_at timestamp_ntz""",
)
GOLD = (
    DIM_CHANNELS,
    DIM_VIDEOS,
    FACT_VIDEO_STATS,
    CHANNEL_MART,
    CATEGORY_MART,
    KPI_MART,
)

# Audit tables.

QUARANTINE = Table(
    "quarantine_records",
    """rejected_id bigint, source_table string, row_no bigint, batch_at timestamp_ntz, failure_reason string,
    raw_row_data string, batch_id string, run_id string""",
    serial="rejected_id",
)
RULE_RESULTS = Table(
    "dq_rule_summary",
    """batch_at timestamp_ntz, table_name string, column_name string, rule_type string, status string,
    failed_records_count bigint, batch_id string, run_id string""",
)
RUN_LEDGER = Table(
    "run_ledger",
    f"""run_id string, job_name string, batch_type string, start_time timestamp_ntz, end_time timestamp_ntz,
    status string, duration_seconds decimal(10,2), {_RUN_COUNTERS}""",
)
ERROR_LOG = Table(
    "error_log",
    "event_id bigint, run_id string, error_message string, stack_trace string, created_at timestamp_ntz",
)

WAREHOUSE = (*BRONZE.values(), *SILVER.values(), *GOLD, QUARANTINE, RULE_RESULTS)

# CSV path templates per layer, relative to the warehouse root. {name} is a feed name or, for gold, a table name.

CSV_FOLDERS = {
    "bronze": "bronze/{name}/{batch}",
    "silver": "silver/{name}/{batch}",
    "rejected": "metadata/rejected/{batch}/{name}_rejected",
    "gold": "gold/{name}",
}


def batch_folders(layer: str, feed: Feed, batch_ids: Iterable[str]) -> dict[str, str]:
    """Map each batch id to the feed's CSV folder in the given layer."""
    return {
        batch_id: CSV_FOLDERS[layer].format(name=feed.name, batch=batch_id)
        for batch_id in batch_ids
    }


def export_folder(table: Table) -> str:
    """Return the CSV export folder for a gold table."""
    return CSV_FOLDERS["gold"].format(name=table.name)
