WITH placed AS (
    SELECT comment_id, grab_date, coalesce(d.video_id, 'UNKNOWN') AS video_id
    FROM silver_comments c
    LEFT JOIN dim_videos d ON d.video_id = c.video_id
)
SELECT p.*, coalesce(v.channel_id, 'UNKNOWN') AS channel_id, coalesce(v.version, 1) AS channel_version,
    CASE WHEN v.version IS NULL THEN 'Unknown Channel' ELSE v.name END AS channel_name
FROM placed p
JOIN dim_videos d USING (video_id)
LEFT JOIN channel_versions v
    ON v.channel_id = d.channel_id AND v.effective_start <= grab_date AND grab_date < v.effective_end
