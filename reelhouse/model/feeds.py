"""Columns, cleansing logic and validation rules for the channel, video and comment feeds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reelhouse.functions.parsing import (
    is_negative_number,
    parse_count,
    parse_decimal,
    parse_flag,
    parse_timestamp,
)
from reelhouse.functions.text import clean, clean_and_cut, drop_trailing_crs, is_missing
from reelhouse.operators.ordering import first_per_group
from reelhouse.operators.quality import Rule, RuleSet, filter_rejected_rows
from reelhouse.operators.sifting import PrefilterResult, prefilter_duplicates

LINEAGE_COLUMNS = ("row_no", "batch_at", "batch_id", "source_file", "loaded_at")
CAST_FAILURE = "Data type casting failure"


class FieldType(NamedTuple):
    """A column's validated data type and the function that parses raw text into it."""

    data_type: str
    parse: Callable[[Column], Column]


TEXT = FieldType("string", clean)
SHORT_TEXT = FieldType("string", clean_and_cut)
COUNT = FieldType("bigint", parse_count)
SECONDS = FieldType(
    "decimal(12,2)", partial(parse_decimal, data_type=DecimalType(12, 2))
)
FLAG = FieldType("boolean", parse_flag)
TIMESTAMP = FieldType("timestamp_ntz", parse_timestamp)


class Field(NamedTuple):
    """A feed column: its CSV ``header``, its ``name`` in the silver layer and its type."""

    header: str
    name: str
    kind: FieldType

    @property
    def source(self) -> str:
        """The column name in the bronze layer."""
        return self.header.lower()


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed definition. The first field is the business key.

    Its methods take raw rows with lineage columns. Rules reference each field's typed value by its name and the
    original text as ``raw_<name>``; they are built lazily because column expressions need an active SparkSession.
    """

    name: str
    fields: Sequence[Field]
    build_rules: Callable[[], Sequence[Rule]]

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    @property
    def key(self) -> str:
        """The name of the business key column in the silver layer."""
        return self.fields[0].name

    @property
    def file_name(self) -> str:
        """The name of the feed's source file."""
        return f"{self.name}.csv"

    @property
    def audit_name(self) -> str:
        """The name of the silver table as recorded in audit tables."""
        return f"silver.{self.name}"

    @property
    def headers(self) -> list[str]:
        """The declared CSV header."""
        return [field.header for field in self.fields]

    @property
    def sources(self) -> list[str]:
        """The bronze layer's string columns."""
        return [field.source for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The silver layer's typed columns."""
        return [field.name for field in self.fields]

    @cached_property
    def rules(self) -> RuleSet:
        """The feed's validation rules. Keys must be unique per batch; file order decides which duplicate is kept."""
        return RuleSet(
            self.build_rules(), key=self.key, scope="batch_at", order="row_no"
        )

    def normalize(self, raw_df: DataFrame) -> DataFrame:
        """Strip trailing carriage returns, the only change made to values in the bronze layer."""
        return raw_df.withColumns(self._normalized)

    def cleanse(self, raw_df: DataFrame) -> DataFrame:
        """Parse every row, valid or not, keeping the original text alongside the typed values."""
        return raw_df.select(self._cleansed)

    def check(self, raw_df: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """Validate every row and return its typed and raw values, rule violations and ``reject_reason``."""
        return self.rules.check(self.cleanse(raw_df), earlier)

    def check_stored(self, raw_df: DataFrame) -> DataFrame:
        """Like :meth:`check`, for input that is cheap to rescan. Only duplicate candidates are shuffled."""
        candidates_df, unique_df = self._sift_repeats(raw_df)
        return self.check(candidates_df).unionByName(
            self.rules.check_unrepeated(self.cleanse(unique_df))
        )

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows, cleansed and typed, with their batch columns and ``cleansed_at``."""
        valid_df = self.rules.keep_valid(self.cleanse(raw_df))
        return valid_df.selectExpr(*self.columns, "batch_at", "batch_id", "cleansed_at")

    def stage_stored(self, raw_df: DataFrame) -> DataFrame:
        """Like :meth:`stage`, for input that is cheap to rescan. Only duplicate candidates are shuffled."""
        candidates_df, unique_df = self._sift_repeats(raw_df)
        staged_df = self.stage(candidates_df)
        return staged_df.unionByName(
            self.rules.keep_valid_unrepeated(self.cleanse(unique_df)).select(
                *staged_df.columns
            )
        )

    def current(self, staged_df: DataFrame) -> DataFrame:
        """Return the latest row for each key, equivalent to upserting ``staged_df`` in batch order."""
        return first_per_group(staged_df, [self.key], [F.desc("batch_at")])

    def current_stored(self, staged_df: DataFrame) -> DataFrame:
        """Like :meth:`current`, for input that is cheap to rescan. Only duplicate candidates are shuffled."""
        candidates_df, unique_df = prefilter_duplicates(staged_df, [self.key])
        return self.current(candidates_df).unionByName(unique_df)

    def rejects(self, checked_df: DataFrame) -> DataFrame:
        """Return the rejected rows with their raw values, lineage columns and ``reject_reason``."""
        raw_cols = (f"raw_{field.name} as {field.source}" for field in self.fields)
        return self.normalize(
            filter_rejected_rows(checked_df).selectExpr(
                *raw_cols, *LINEAGE_COLUMNS, "reject_reason"
            )
        )

    def quarantine(self, rejected_df: DataFrame) -> DataFrame:
        """Convert :meth:`rejects` output to the shared quarantine schema, with each row and its lineage as JSON."""
        payload = F.struct(
            *self.sources, "row_no", "batch_id", "source_file", "loaded_at"
        )
        json_options = {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        }
        return rejected_df.select(
            F.lit(self.audit_name).alias("source_table"),
            "row_no",
            "batch_at",
            "batch_id",
            F.col("reject_reason").alias("failure_reason"),
            F.to_json(payload, json_options).alias("raw_row_data"),
        )

    def _sift_repeats(self, raw_df: DataFrame) -> PrefilterResult:
        key_field = self.fields[0]
        return prefilter_duplicates(
            raw_df, [key_field.kind.parse(F.col(key_field.source)), self.rules.scope]
        )

    @cached_property
    def _normalized(self) -> dict[str, Column]:
        return {source: drop_trailing_crs(F.col(source)) for source in self.sources}

    @cached_property
    def _cleansed(self) -> list[Column]:
        return [
            *(
                field.kind.parse(F.col(field.source)).alias(field.name)
                for field in self.fields
            ),
            *(F.col(field.source).alias(f"raw_{field.name}") for field in self.fields),
            *map(F.col, LINEAGE_COLUMNS),
            F.col("batch_at").alias("cleansed_at"),
        ]


def failed_to_parse(column: str) -> Column:
    """Return whether a cleansed row has a raw value for ``column`` that could not be parsed."""
    return F.col(column).isNull() & ~is_missing(F.col(f"raw_{column}"))


def _required_key_rule(column: str, rule_type: str, message: str) -> Rule:
    return Rule(column, rule_type, message, F.col(column).isNull())


def _required_parent_rule(column: str, rule_type: str, message: str) -> Rule:
    """Require a foreign key, checking its raw value: a blank id passes, and its row maps to the unknown member."""
    return Rule(column, rule_type, message, is_missing(F.col(f"raw_{column}")))


def _unique_rule(column: str, message: str) -> Rule:
    return Rule(column, "duplicate_check", message)


def _non_negative_rule(
    column: str, message: str, is_negative: Column | None = None
) -> Rule:
    return Rule(
        column,
        "sign_check",
        message,
        F.col(column) < 0 if is_negative is None else is_negative,
        logged=False,
    )


def _type_check_rule(column: str, logged: bool = True) -> Rule:
    return Rule(column, "type_check", CAST_FAILURE, failed_to_parse(column), logged)


def _channel_rules() -> list[Rule]:
    return [
        _required_key_rule("channel_id", "null_check", "Null channel ID"),
        _unique_rule("channel_id", "Duplicate channel ID in batch"),
    ]


def _video_rules() -> list[Rule]:
    is_negative_length = F.col("length").isNotNull() & is_negative_number(
        F.col("raw_length")
    )
    return [
        _required_key_rule("video_id", "null_check_id", "Null video ID"),
        _required_parent_rule("channel_id", "null_check_channel", "Null Channel ID"),
        _unique_rule("video_id", "Duplicate video ID in batch"),
        _non_negative_rule("views_count", "ViewsCount cannot be negative"),
        _non_negative_rule("likes_count", "LikesCount cannot be negative"),
        _non_negative_rule("dislikes_count", "DislikesCount cannot be negative"),
        _non_negative_rule("length", "Length cannot be negative", is_negative_length),
        _type_check_rule("length"),
        _type_check_rule("views_count"),
        _type_check_rule("likes_count", logged=False),
        _type_check_rule("dislikes_count", logged=False),
        _type_check_rule("grab_date"),
    ]


def _comment_rules() -> list[Rule]:
    return [
        _required_key_rule("comment_id", "null_check_id", "Null comment ID"),
        _required_parent_rule("video_id", "null_check_video", "Null Video ID"),
        _unique_rule("comment_id", "Duplicate comment ID in batch"),
        _non_negative_rule("like_count", "LikeCount cannot be negative"),
        _type_check_rule("like_count"),
        _type_check_rule("grab_date"),
    ]


CHANNELS = Feed(
    "channels",
    (
        Field("Id", "channel_id", SHORT_TEXT),
        Field("Name", "name", SHORT_TEXT),
        Field("Keywords", "keywords", TEXT),
        Field("Description", "description", TEXT),
        Field("Tags", "tags", TEXT),
        Field("UserId", "user_id", SHORT_TEXT),
    ),
    _channel_rules,
)

VIDEOS = Feed(
    "videos",
    (
        Field("Id", "video_id", SHORT_TEXT),
        Field("Title", "title", SHORT_TEXT),
        Field("Description", "description", TEXT),
        Field("Length", "length", SECONDS),
        Field("ViewsCount", "views_count", COUNT),
        Field("Keywords", "keywords", TEXT),
        Field("LikesCount", "likes_count", COUNT),
        Field("CategoryId", "category_id", SHORT_TEXT),
        Field("DislikesCount", "dislikes_count", COUNT),
        Field("UserId", "user_id", SHORT_TEXT),
        Field("IsLiveContent", "is_live_content", FLAG),
        Field("ChannelId", "channel_id", SHORT_TEXT),
        Field("GrabDate", "grab_date", TIMESTAMP),
    ),
    _video_rules,
)

COMMENTS = Feed(
    "comments",
    (
        Field("Id", "comment_id", SHORT_TEXT),
        Field("Text", "text", TEXT),
        Field("AuthorName", "author_name", SHORT_TEXT),
        Field("AuthorChannelId", "author_channel_id", SHORT_TEXT),
        Field("PublishedTime", "published_time", TEXT),
        Field("LikeCount", "like_count", COUNT),
        Field("VideoId", "video_id", SHORT_TEXT),
        Field("GrabDate", "grab_date", TIMESTAMP),
    ),
    _comment_rules,
)

FEEDS = (CHANNELS, VIDEOS, COMMENTS)
