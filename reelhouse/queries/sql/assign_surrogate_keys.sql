SELECT video_id, row_number() OVER (ORDER BY min(batch_at), video_id) AS video_sk, min(batch_at) AS first_batch_at
FROM stage_videos
WHERE video_id <> 'UNKNOWN'
GROUP BY video_id
