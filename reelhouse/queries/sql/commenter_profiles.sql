WITH placed AS (
    SELECT c.*, v.channel_id, count(v.channel_id) OVER (PARTITION BY author_channel_id, v.channel_id) AS on_channel
    FROM silver_comments c
    LEFT JOIN silver_videos v USING (video_id)
    WHERE author_channel_id IS NOT NULL
)
SELECT author_channel_id, count(*) AS comments, TRY_CAST(sum(like_count) AS BIGINT) AS likes_received,
    count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
    first(channel_id ORDER BY on_channel DESC, channel_id) AS favorite_channel_id,
    min(grab_date) AS first_seen, max(grab_date) AS last_seen
FROM placed
GROUP BY author_channel_id
