-- The comments that have both an author and a channel.
SELECT author_channel_id, v.channel_id, c.batch_at
FROM silver_comments c
JOIN silver_videos v USING (video_id)
WHERE author_channel_id IS NOT NULL AND v.channel_id IS NOT NULL
