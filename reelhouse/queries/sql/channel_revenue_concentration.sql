WITH revenues AS (
    SELECT channel_id, coalesce(estimated_revenue, 0) AS estimated_revenue
    FROM mart_channel_performance
    WHERE channel_id <> 'UNKNOWN'
)
SELECT channel_id, row_number() OVER w AS place, estimated_revenue,
    (sum(estimated_revenue) OVER w)::DECIMAL(25, 2) AS running_revenue,
    running_revenue::DOUBLE / nullif(sum(estimated_revenue) OVER (), 0) AS running_share
FROM revenues
WINDOW w AS (ORDER BY estimated_revenue DESC, channel_id)
