WITH sums(layer, videos, views, likes, comments) AS (
    SELECT 'silver', count(*), sum(views_count), sum(likes_count), (SELECT count(*) FROM silver_comments)
    FROM silver_videos
    UNION ALL SELECT 'snapshot', count(*), sum(views_count), sum(likes_count), sum(comments_count)
    FROM latest_video_snapshot
    UNION ALL SELECT 'channel_mart', sum(total_videos), sum(total_views), sum(total_likes), sum(total_comments)
    FROM mart_channel_performance
    UNION ALL SELECT 'category_mart', sum(total_videos), sum(total_views), sum(total_likes), NULL
    FROM mart_category_insights
    UNION ALL SELECT 'kpi_mart', total_videos, total_views, total_likes, total_comments
    FROM mart_kpi_summary
), layers AS (
    SELECT layer, TRY_CAST(coalesce(COLUMNS('videos|views|likes'), 0) AS BIGINT),
        CASE WHEN layer <> 'category_mart' THEN coalesce(comments, 0)::BIGINT END AS comments
    FROM sums
)
SELECT *, views - (SELECT views FROM layers WHERE layer = 'snapshot') AS views_gap FROM layers
