SELECT coalesce(job_name, 'UNKNOWN') AS job_name, start_time::DATE AS run_date, count(*) AS runs,
    count(*) FILTER (status = 'success') AS succeeded, count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'running') AS running,
    median(duration_seconds::DOUBLE) FILTER (status = 'success') AS median_seconds,
    sum(records_rejected) FILTER (status = 'success' AND records_processed IS NOT NULL)
        / nullif(sum(records_processed) FILTER (status = 'success' AND records_rejected IS NOT NULL), 0) AS reject_rate
FROM run_ledger
GROUP BY ALL
