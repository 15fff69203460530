SELECT run_id, status, start_time, end_time,
    count(*) FILTER (event_type = 'start') AS attempts, count(*) FILTER (event_type = 'failure') AS failures
FROM run_ledger
JOIN counted_run_events USING (run_id)
GROUP BY ALL
