-- The fact without its generated keys. Both parents are rebuilt as they stood after each batch.
WITH comments_then AS (
    SELECT b.batch_at, c.video_id
    FROM feed_batches b
    JOIN stage_comments c ON c.batch_at <= b.batch_at
    QUALIFY c.batch_at = max(c.batch_at) OVER (PARTITION BY b.batch_at, c.comment_id)
), versions_then AS (
    SELECT b.batch_at, v.* REPLACE (
        lead(effective_start, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY b.batch_at, channel_id ORDER BY version)
            AS effective_end)
    FROM feed_batches b
    JOIN channel_versions v ON v.loaded_at <= b.batch_at
)
SELECT s.video_id, s.batch_at, coalesce(v.channel_sk, -1) AS channel_sk,
    coalesce(v.channel_id, 'UNKNOWN') AS channel_id, coalesce(v.version, 1) AS channel_version,
    views_count, likes_count, dislikes_count, coalesce(n, 0) AS comments_count,
    TRY_CAST(((20000 * (likes_count::HUGEINT + dislikes_count + comments_count) + views_count)
        // nullif(2 * views_count::HUGEINT, 0))::DECIMAL(30, 0) * 0.0001 AS DECIMAL(10, 4)) AS engagement_rate,
    TRY_CAST(views_count::DECIMAL(30, 0) * 0.002 AS DECIMAL(15, 2)) AS virtual_revenue,
    grab_date
FROM stage_videos s
LEFT JOIN (SELECT batch_at, video_id, count(*) AS n FROM comments_then GROUP BY ALL) USING (batch_at, video_id)
LEFT JOIN versions_then v ON v.batch_at = s.batch_at AND v.channel_id = s.channel_id
    AND v.effective_start <= grab_date AND grab_date < v.effective_end
