WITH kept AS (
    SELECT * FROM video_snapshots
    QUALIFY row_number() OVER (PARTITION BY channel_sk, video_id ORDER BY grab_date DESC, batch_at DESC) = 1
), figures AS (
    SELECT v.channel_id, version, name, count(video_id) AS videos,
        TRY_CAST(coalesce(sum(views_count), 0) AS BIGINT) AS total_views,
        (sum(likes_count) + sum(dislikes_count) + sum(comments_count)) / nullif(sum(views_count), 0) AS engagement_rate
    FROM channel_versions v
    LEFT JOIN kept USING (channel_sk)
    WHERE v.channel_id <> 'UNKNOWN'
    GROUP BY ALL
)
SELECT *, lag(engagement_rate) OVER (PARTITION BY channel_id ORDER BY version) AS previous_rate FROM figures
