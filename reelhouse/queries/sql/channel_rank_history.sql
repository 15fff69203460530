WITH ranks AS (
    SELECT as_of AS batch_at, channel_id, TRY_CAST(sum(views_count) AS BIGINT) AS total_views,
        rank() OVER (PARTITION BY as_of ORDER BY sum(views_count) DESC) AS view_rank
    FROM past_latest_snapshots
    WHERE channel_id <> 'UNKNOWN'
    GROUP BY as_of, channel_id
)
SELECT r.*, o.view_rank - r.view_rank AS places_gained
FROM ranks r
JOIN (SELECT batch_at, lag(batch_at) OVER (ORDER BY batch_at) AS before_at FROM feed_batches) USING (batch_at)
LEFT JOIN ranks o ON o.channel_id = r.channel_id AND o.batch_at = before_at
