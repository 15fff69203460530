WITH videos_then AS (
    SELECT b.batch_at AS as_of, video_id, arg_max(coalesce(category_id, 'UNKNOWN'), s.batch_at) AS category_id
    FROM feed_batches b
    JOIN stage_videos s ON s.batch_at <= b.batch_at
    GROUP BY ALL
)
SELECT b.batch_at,
    (SELECT count(*) FROM channel_versions WHERE loaded_at <= b.batch_at) AS channel_rows,
    1 + (SELECT count(*) FROM videos_then WHERE as_of = b.batch_at AND video_id <> 'UNKNOWN') AS video_rows,
    (SELECT count(*) FROM stage_videos s WHERE s.batch_at <= b.batch_at) AS fact_rows,
    (SELECT count(*) FROM past_channel_marts WHERE as_of = b.batch_at) AS channel_mart_rows,
    (SELECT count(DISTINCT category_id) FROM videos_then WHERE as_of = b.batch_at) AS category_mart_rows
FROM feed_batches b
