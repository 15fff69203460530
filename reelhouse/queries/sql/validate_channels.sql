SELECT row_no, batch_at, id AS channel_id,
    CASE WHEN id IS NULL THEN 'Null channel ID; ' WHEN repeated THEN 'Duplicate channel ID in batch; ' ELSE '' END
        AS reject_reason
FROM feed_rows
WHERE feed = 'channels'
