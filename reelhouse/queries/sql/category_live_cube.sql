SELECT category_id, is_live_content,
    CASE WHEN length = 0 THEN 'none' WHEN length < 240 THEN 'short' WHEN length < 1200 THEN 'medium' ELSE 'long' END
        AS length_band,
    count(*) AS total_videos, count(DISTINCT nullif(channel_id, 'UNKNOWN')) AS total_channels,
    TRY_CAST(sum(views_count) AS BIGINT) AS total_views, sum(reactions) / nullif(sum(views_count), 0) AS engagement_rate
FROM video_catalog
GROUP BY CUBE (category_id, is_live_content, length_band)
HAVING count(*) > 0
