SELECT feed, batch_at, column_name, count(*) AS row_count, count(*) - count(cleaned) AS null_rows,
    count(*) FILTER (cleaned <> raw) AS padded_rows, count(DISTINCT cleaned) AS distinct_values,
    max(length(cleaned))::INT AS max_length
FROM feed_cells
GROUP BY ALL
