WITH earlier AS (
    SELECT * EXCLUDE (as_of)
    FROM past_channel_marts
    WHERE as_of = (SELECT batch_at FROM feed_batches ORDER BY batch_at DESC LIMIT 1 OFFSET 1)
)
SELECT coalesce(o.channel_id, n.channel_id) AS channel_id,
    CASE WHEN o.channel_id IS NULL THEN 'insert' WHEN n.channel_id IS NULL THEN 'delete' ELSE 'update' END AS action,
    o.total_videos AS old_videos, n.total_videos AS new_videos, o.total_views AS old_views, n.total_views AS new_views
FROM earlier o
FULL JOIN mart_channel_performance n ON n.channel_id = o.channel_id
WHERE o IS DISTINCT FROM n
