SELECT batch_at, feed, feed || '.csv' AS source_file, count(DISTINCT row_no) AS row_count,
    coalesce(sum(length(rtrim(raw, chr(13)))), 0)::BIGINT AS text_length
FROM feed_batches
CROSS JOIN (VALUES ('channels'), ('videos'), ('comments')) feeds(feed)
LEFT JOIN feed_cells USING (batch_at, feed)
GROUP BY batch_at, feed
