SELECT b.batch_at, feeds.feed, count(*) FILTER (v.batch_at = b.batch_at) AS raw_rows,
    count(*) FILTER (v.batch_at = b.batch_at AND reject_reason = '') AS valid_rows,
    raw_rows - valid_rows AS rejected_rows,
    count(DISTINCT (v.feed, record_id)) FILTER (reject_reason = '') AS stored_rows
FROM feed_batches b
CROSS JOIN (VALUES ('channels'), ('videos'), ('comments'), ('all')) feeds(feed)
LEFT JOIN row_verdicts v ON v.batch_at <= b.batch_at AND feeds.feed IN (v.feed, 'all')
GROUP BY b.batch_at, feeds.feed
