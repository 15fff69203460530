-- The channel dimension with typed bounds; `loaded_at` is the batch that brought the version.
WITH deliveries AS (
    SELECT channel_id, name, keywords, tags, batch_at AS loaded_at FROM stage_channels
    UNION ALL SELECT 'UNKNOWN', 'Unknown Channel', 'UNKNOWN', 'UNKNOWN', TIMESTAMP '0001-01-01'
), changes AS (
    SELECT * FROM deliveries
    QUALIFY [name, keywords, tags]
        IS DISTINCT FROM lag([name, keywords, tags]) OVER (PARTITION BY channel_id ORDER BY loaded_at)
)
SELECT *, (row_number() OVER w)::INT AS version,
    CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '1900-01-01' ELSE loaded_at END AS effective_start,
    lead(loaded_at, 1, TIMESTAMP '9999-12-31 23:59:59') OVER w AS effective_end,
    lead(loaded_at) OVER w IS NULL AS is_current,
    coalesce(nullif(row_number() OVER (ORDER BY loaded_at, channel_id) - 1, 0), -1) AS channel_sk
FROM changes
WINDOW w AS (PARTITION BY channel_id ORDER BY loaded_at)
