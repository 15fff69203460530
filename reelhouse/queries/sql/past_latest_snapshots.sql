-- Each video's latest snapshot as it stood after the batch `as_of`.
SELECT b.batch_at AS as_of, s.*
FROM feed_batches b
JOIN video_snapshots s ON s.batch_at <= b.batch_at
QUALIFY row_number() OVER (PARTITION BY as_of, video_id ORDER BY grab_date DESC NULLS FIRST, s.batch_at DESC) = 1
