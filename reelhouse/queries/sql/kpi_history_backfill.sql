SELECT b.batch_at,
    (SELECT count(DISTINCT c.channel_id) FROM stage_channels c
        WHERE c.batch_at <= b.batch_at AND c.channel_id <> 'UNKNOWN') AS total_channels,
    count(nullif(video_id, 'UNKNOWN')) AS total_videos,
    TRY_CAST(sum(views_count) AS BIGINT) AS total_views,
    TRY_CAST(sum(likes_count) AS BIGINT) AS total_likes,
    TRY_CAST(sum(comments_count) AS BIGINT) AS total_comments,
    TRY_CAST(sum(virtual_revenue) AS DECIMAL(15, 2)) AS total_virtual_revenue,
    TRY_CAST(((20000 * (sum(likes_count) + sum(dislikes_count) + sum(comments_count)) + sum(views_count))
        // nullif(2 * sum(views_count), 0))::DECIMAL(30, 0) * 0.0001 AS DECIMAL(10, 4)) AS overall_engagement_rate
FROM feed_batches b
LEFT JOIN past_latest_snapshots s ON s.as_of = b.batch_at
GROUP BY b.batch_at
