WITH messages AS (
    SELECT *, unnest(string_split(reject_reason, '; ')) AS message
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_at, feed) AS raw_rows FROM row_verdicts)
)
SELECT batch_at, feed, message, count(*) AS failed_rows,
    count(*) FILTER (reject_reason = message || '; ') AS sole_reason_rows, count(*) / max(raw_rows) AS failed_share
FROM messages
WHERE message <> ''
GROUP BY batch_at, feed, message
