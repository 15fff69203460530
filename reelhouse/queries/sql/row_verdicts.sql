SELECT 'channels' AS feed, row_no, batch_at, channel_id AS record_id, reject_reason FROM validate_channels
UNION ALL SELECT 'videos', * FROM validate_videos
UNION ALL SELECT 'comments', * FROM validate_comments
