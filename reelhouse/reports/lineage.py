"""Row lineage per batch, queried from the registered views with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.model.feeds import FEEDS
from reelhouse.model.tables import BRONZE, SILVER
from reelhouse.operators.stacking import union_tables

_FEED_LINEAGE_SQL = """
WITH loads AS (
    SELECT batch_at, batch_id, run_id, count_if(status = 'failed') AS failed_rules
    FROM dq_rule_summary WHERE table_name = :audit_name GROUP BY ALL
),
raw AS (SELECT batch_id, count(*) AS n FROM IDENTIFIER(:raw_table) GROUP BY batch_id),
kept AS (SELECT batch_id, count(*) AS n FROM IDENTIFIER(:validated_table) GROUP BY batch_id),
reasons AS (
    SELECT run_id, batch_id, failure_reason, count(*) AS n
    FROM quarantine_records WHERE source_table = :audit_name GROUP BY ALL
),
rejected AS (
    SELECT run_id, batch_id, sum(n) AS total, min_by(failure_reason, struct(-n, failure_reason)) AS top_reason
    FROM reasons GROUP BY ALL
)
SELECT
    batch_at,
    :feed AS feed,
    status AS run_status,
    coalesce(raw.n, 0) AS raw_rows,
    coalesce(rejected.total, 0) AS rejected_rows,
    coalesce(kept.n, 0) AS current_rows,
    raw_rows - rejected_rows - current_rows AS superseded_rows,
    failed_rules,
    top_reason
FROM loads
LEFT JOIN run_ledger USING (run_id)
LEFT JOIN raw USING (batch_id)
LEFT JOIN kept USING (batch_id)
LEFT JOIN rejected USING (run_id, batch_id)
"""


def batch_lineage(spark: SparkSession) -> DataFrame:
    """Count raw, rejected, current and superseded rows per batch and feed, with the top reject reason.

    Reads the views created by :func:`reelhouse.plans.views.register_views`.
    """
    return union_tables(
        spark.sql(
            _FEED_LINEAGE_SQL,
            {
                "feed": feed.name,
                "audit_name": feed.audit_name,
                "raw_table": BRONZE[feed].name,
                "validated_table": SILVER[feed].name,
            },
        )
        for feed in FEEDS
    )
