SELECT batch_at, count(*) AS raw_rows, count(*) FILTER (reject_reason <> '') AS rejected_rows,
    count(*) FILTER (reject_reason LIKE '%Duplicate%') AS duplicate_rows,
    count(*) FILTER (reject_reason LIKE '%casting%') AS cast_failures, rejected_rows / raw_rows AS reject_rate
FROM validate_comments
GROUP BY batch_at
