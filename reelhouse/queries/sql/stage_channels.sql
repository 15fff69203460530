SELECT channel_id, c['name'].cut AS name, c['keywords'].cleaned AS keywords, c['description'].cleaned AS description,
    c['tags'].cleaned AS tags, c['userid'].cut AS user_id, batch_at
FROM feed_rows
JOIN validate_channels USING (row_no, batch_at)
WHERE feed = 'channels' AND reject_reason = ''
