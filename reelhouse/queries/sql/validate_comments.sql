SELECT row_no, batch_at, id AS comment_id, concat(
    CASE WHEN id IS NULL THEN 'Null comment ID; ' END,
    CASE WHEN c['videoid'].missing THEN 'Null Video ID; ' END,
    CASE WHEN repeated THEN 'Duplicate comment ID in batch; ' END,
    CASE WHEN c['likecount'].as_count < 0 THEN 'LikeCount cannot be negative; ' END,
    CASE WHEN c['likecount'].as_count IS NULL OR (c['grabdate'].as_time IS NULL AND NOT c['grabdate'].missing)
        THEN 'Data type casting failure; ' END
) AS reject_reason
FROM feed_rows
WHERE feed = 'comments'
