SELECT c['videoid'].cut AS video_id, c['grabdate'].as_time::DATE::TIMESTAMP AS window_start, count(*) AS deliveries,
    max(c['likecount'].as_count) FILTER (c['likecount'].as_count >= 0) AS max_likes
FROM feed_rows
WHERE feed = 'comments' AND video_id IS NOT NULL AND window_start IS NOT NULL
GROUP BY ALL
