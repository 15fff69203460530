-- The ids and parent ids of all dumps, without trailing carriage returns and null tokens.
WITH keys AS (
    SELECT feed, row_no, batch_at, column_name, rtrim(raw, chr(13)) AS value
    FROM feed_cells
    WHERE column_name IN ('id', 'channelid', 'videoid')
), nullable AS (
    SELECT * REPLACE (CASE WHEN value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN value END AS value)
    FROM keys
)
SELECT feed, row_no, batch_at,
    max(value) FILTER (column_name = 'id') AS id, max(value) FILTER (column_name <> 'id') AS parent
FROM nullable
GROUP BY ALL
