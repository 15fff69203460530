SELECT * FROM stage_videos QUALIFY batch_at = max(batch_at) OVER (PARTITION BY video_id)
