-- Each video's latest snapshot with its current attributes.
SELECT s.*, coalesce(v.category_id, 'UNKNOWN') AS category_id, v.title, v.length, v.is_live_content, v.keywords,
    v.channel_id AS current_channel_id, s.likes_count::HUGEINT + s.dislikes_count + s.comments_count AS reactions
FROM latest_video_snapshot s
JOIN silver_videos v USING (video_id)
