SELECT * EXCLUDE (channel_sk)
FROM video_snapshots
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY grab_date DESC NULLS FIRST, batch_at DESC) = 1
