SELECT DISTINCT id AS comment_id, c['videoid'].cut AS video_id, c['grabdate'].as_time AS grab_date
FROM feed_rows
WHERE feed = 'comments' AND comment_id IS NOT NULL AND video_id IS NOT NULL AND grab_date IS NOT NULL
