SELECT row_no, batch_at, id AS video_id, concat(
    CASE WHEN id IS NULL THEN 'Null video ID; ' END,
    CASE WHEN c['channelid'].missing THEN 'Null Channel ID; ' END,
    CASE WHEN repeated THEN 'Duplicate video ID in batch; ' END,
    CASE WHEN views_count < 0 THEN 'ViewsCount cannot be negative; ' END,
    CASE WHEN likes_count < 0 THEN 'LikesCount cannot be negative; ' END,
    CASE WHEN dislikes_count < 0 THEN 'DislikesCount cannot be negative; ' END,
    CASE WHEN c['length'].below_zero AND NOT length_failed THEN 'Length cannot be negative; ' END,
    CASE WHEN views_count IS NULL OR likes_count IS NULL OR dislikes_count IS NULL OR length_failed OR date_failed
        THEN 'Data type casting failure; ' END
) AS reject_reason
FROM feed_rows
JOIN parse_abbreviated_counts USING (row_no)
JOIN coerce_video_types USING (row_no)
WHERE feed = 'videos'
