WITH sizes AS (
    SELECT table_name, row_count FROM gold_csv_export
    UNION ALL SELECT 'bronze_' || feed, sum(raw_rows)::BIGINT FROM silver_stage_run WHERE feed <> 'all' GROUP BY feed
    UNION ALL SELECT 'silver_' || feed, max(stored_rows) FROM silver_stage_run WHERE feed <> 'all' GROUP BY feed
    UNION ALL SELECT 'quarantine_records', count(*) FROM row_verdicts WHERE reject_reason <> ''
    UNION ALL SELECT 'dq_rule_summary', count(*) FROM dq_rule_summary
), phases AS (
    SELECT 'reclaimed' AS phase, table_name, row_count FROM sizes
    UNION ALL SELECT 'reset', table_name, starts_with(table_name, 'dim_')::BIGINT FROM sizes
)
SELECT phase, table_name, row_count AS live_rows, row_count AS disk_rows FROM phases
