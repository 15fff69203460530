WITH orphans AS (
    SELECT 'channels' AS parent_feed, channel_id AS missing_id, batch_at
    FROM silver_videos ANTI JOIN silver_channels USING (channel_id)
    UNION ALL
    SELECT 'videos', video_id, batch_at
    FROM silver_comments ANTI JOIN silver_videos USING (video_id)
)
SELECT parent_feed, missing_id, count(*) AS child_rows, max(batch_at) AS last_batch_at,
    EXISTS (SELECT 1 FROM row_verdicts WHERE feed = parent_feed AND record_id = missing_id) AS was_rejected
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY parent_feed, missing_id
