SELECT 'dim_channels' AS table_name, count(*) AS row_count, coalesce(sum(length(name)), 0)::BIGINT AS text_length
FROM dim_channels
UNION ALL SELECT 'dim_videos', count(*), coalesce(sum(length(description)), 0)::BIGINT FROM dim_videos
UNION ALL SELECT 'fact_video_stats', count(*), 0 FROM video_snapshots
UNION ALL SELECT 'mart_channel_performance', count(*), coalesce(sum(length(channel_name)), 0)::BIGINT
FROM mart_channel_performance
UNION ALL SELECT 'mart_category_insights', count(*), coalesce(sum(length(top_video_title)), 0)::BIGINT
FROM mart_category_insights
UNION ALL SELECT 'mart_kpi_summary', 1, 0
