SELECT video_id, batch_at, s.channel_id AS wanted_channel_id,
    CASE WHEN coalesce(s.channel_id, 'UNKNOWN') = 'UNKNOWN' THEN 'no_channel'
        WHEN s.grab_date IS NULL OR year(s.grab_date) < 1900 THEN 'no_date'
        WHEN s.channel_id NOT IN (SELECT channel_id FROM channel_versions) THEN 'never_loaded'
        ELSE 'late_channel' END AS cause,
    v.version AS repaired_version, v.name AS repaired_name
FROM video_snapshots f
JOIN stage_videos s USING (video_id, batch_at)
LEFT JOIN channel_versions v ON v.channel_id = nullif(s.channel_id, 'UNKNOWN')
    AND v.effective_start <= s.grab_date AND s.grab_date < v.effective_end
WHERE f.channel_id = 'UNKNOWN'
