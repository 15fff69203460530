SELECT coalesce(video_sk, -1) AS video_sk, video_id, title, description, category_id, is_live_content, channel_id,
    first_batch_at AS created_at, batch_at AS updated_at
FROM silver_videos
LEFT JOIN assign_surrogate_keys USING (video_id)
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown Video', 'UNKNOWN', 'UNKNOWN', false, 'UNKNOWN', NULL, NULL
WHERE 'UNKNOWN' NOT IN (SELECT video_id FROM silver_videos)
