-- One row per delivered record, with its cells in a map, and whether an earlier row of its batch has its id.
WITH records AS (
    SELECT feed, row_no, batch_at, map_from_entries(list((column_name, {
        raw: raw, missing: missing, cleaned: cleaned, cut: cut,
        as_time: as_time, as_count: as_count, as_length: as_length, below_zero: below_zero
    }))) AS c
    FROM feed_cells
    GROUP BY ALL
)
SELECT *, c['id'].cut AS id,
    id IS NOT NULL AND row_number() OVER (PARTITION BY feed, batch_at, c['id'].cut ORDER BY row_no) > 1 AS repeated
FROM records
