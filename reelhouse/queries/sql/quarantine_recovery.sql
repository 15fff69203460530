SELECT feed, record_id, count(*) FILTER (reject_reason <> '') AS rejected_rows,
    max(batch_at) FILTER (reject_reason <> '') AS last_rejected_at,
    max(batch_at) FILTER (reject_reason = '') AS last_valid_at,
    CASE WHEN last_valid_at > last_rejected_at THEN 'recovered' WHEN last_valid_at < last_rejected_at THEN 'stale'
        WHEN last_valid_at IS NULL THEN 'never_loaded' ELSE 'duplicate_only' END AS outcome
FROM row_verdicts
WHERE record_id IS NOT NULL
GROUP BY feed, record_id
HAVING rejected_rows > 0
