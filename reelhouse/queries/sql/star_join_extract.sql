SELECT video_id, f.batch_at, title, category_id, is_live_content, length, f.channel_id,
    past.name AS channel_name_then, present.name AS channel_name_now, f.views_count, engagement_rate, virtual_revenue
FROM video_snapshots f
JOIN silver_videos USING (video_id)
JOIN channel_versions past USING (channel_sk)
JOIN channel_versions present ON present.channel_id = f.channel_id AND present.is_current
