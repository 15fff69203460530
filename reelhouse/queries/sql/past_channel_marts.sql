-- The channel mart as it stood after the batch `as_of`.
SELECT as_of, s.channel_id, max(v.name) AS channel_name, count(*)::INT AS total_videos,
    TRY_CAST(sum(views_count) AS BIGINT) AS total_views,
    TRY_CAST(sum(likes_count) AS BIGINT) AS total_likes,
    TRY_CAST(sum(dislikes_count) AS BIGINT) AS total_dislikes,
    TRY_CAST(sum(comments_count) AS BIGINT) AS total_comments,
    TRY_CAST(sum(virtual_revenue) AS DECIMAL(15, 2)) AS estimated_revenue,
    (((2 * sum((engagement_rate * 10000)::HUGEINT) + count(engagement_rate))
        // nullif(2 * count(engagement_rate), 0))::DECIMAL(30, 0) * 0.0001)::DECIMAL(10, 4) AS average_engagement_rate
FROM past_latest_snapshots s
JOIN channel_versions v USING (channel_sk)
GROUP BY as_of, s.channel_id
