WITH runs AS (
    SELECT run_id, first(e ORDER BY place) AS opening, last(e ORDER BY place) AS newest,
        last(e ORDER BY place) FILTER (event_type <> 'start') AS ending,
        last(e ORDER BY place) FILTER (event_type = 'success') AS success
    FROM counted_run_events e
    GROUP BY run_id
)
SELECT run_id, opening.job_name, opening.batch_type, newest.attempt_at AS start_time,
    CASE WHEN newest.event_type <> 'start' THEN newest.event_at END AS end_time,
    CASE newest.event_type WHEN 'start' THEN 'running' WHEN 'failure' THEN 'failed' ELSE 'success' END AS status,
    TRY_CAST(((epoch_us(ending.event_at) - epoch_us(ending.attempt_at) + 5000) // 10000) * 0.01 AS DECIMAL(10, 2))
        AS duration_seconds,
    CASE WHEN success IS NULL THEN 0 ELSE success.records_processed END AS records_processed,
    CASE WHEN success IS NULL THEN 0 ELSE success.records_inserted END AS records_inserted,
    CASE WHEN success IS NULL THEN 0 ELSE success.records_updated END AS records_updated,
    CASE WHEN success IS NULL THEN 0 ELSE success.records_rejected END AS records_rejected
FROM runs
