SELECT video_id, c['title'].cut AS title, c['description'].cleaned AS description, length, views_count,
    c['keywords'].cleaned AS keywords, likes_count, c['categoryid'].cut AS category_id, dislikes_count,
    c['userid'].cut AS user_id, is_live_content, c['channelid'].cut AS channel_id, grab_date, batch_at
FROM feed_rows
JOIN validate_videos USING (row_no, batch_at)
JOIN parse_abbreviated_counts USING (row_no)
JOIN coerce_video_types USING (row_no)
WHERE feed = 'videos' AND reject_reason = ''
