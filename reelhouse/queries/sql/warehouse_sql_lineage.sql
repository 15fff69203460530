WITH fates AS (
    SELECT *, max(batch_at) FILTER (reject_reason = '') OVER (PARTITION BY feed, record_id) AS last_staged,
        count(*) OVER (PARTITION BY feed, batch_at, reject_reason) AS same_reason
    FROM row_verdicts
), rules AS (
    SELECT batch_at, split_part(table_name, '.', 2) AS feed, count(*) FILTER (status = 'failed') AS failed_rules
    FROM dq_rule_summary GROUP BY ALL
)
SELECT batch_at, feed, 'success' AS run_status, count(row_no) AS raw_rows,
    count(*) FILTER (reject_reason <> '') AS rejected_rows,
    count(*) FILTER (reject_reason = '' AND batch_at = last_staged) AS current_rows,
    count(*) FILTER (reject_reason = '' AND batch_at < last_staged) AS superseded_rows,
    failed_rules,
    first(reject_reason ORDER BY same_reason DESC, reject_reason) FILTER (reject_reason <> '') AS top_reason
FROM rules
LEFT JOIN fates USING (batch_at, feed)
GROUP BY batch_at, feed, failed_rules
