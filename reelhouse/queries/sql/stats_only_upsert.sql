SELECT video_id, f.title, f.category_id, f.channel_id, f.length,
    l.views_count, l.likes_count, l.dislikes_count, l.grab_date, l.batch_at
FROM stage_videos f
JOIN silver_videos l USING (video_id)
QUALIFY f.batch_at = min(f.batch_at) OVER (PARTITION BY video_id)
