WITH blocks AS (SELECT batch_at, row_number() OVER (ORDER BY batch_at) - 1 AS block FROM feed_batches)
SELECT block * (SELECT count(*) + 2 FROM assign_surrogate_keys) + video_sk + 2 AS fact_key,
    video_sk, channel_sk, s.* EXCLUDE (channel_sk)
FROM video_snapshots s
JOIN dim_videos USING (video_id)
JOIN blocks USING (batch_at)
