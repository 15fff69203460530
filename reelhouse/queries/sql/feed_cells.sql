-- One row per delivered value, with every way of reading it.
WITH cells AS (
    SELECT 'channels' AS feed, *
    FROM channel_feed UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no, batch_at))))
    UNION ALL
    SELECT 'videos', *
    FROM video_feed UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no, batch_at))))
    UNION ALL
    SELECT 'comments', *
    FROM comment_feed UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no, batch_at))))
), trimmed AS (
    SELECT *,
        regexp_replace(raw, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS stripped,
        coalesce(rtrim(raw, chr(13)), '') = '' AS missing
    FROM cells
), pieces AS (
    SELECT *,
        nullif(nullif(stripped, ''), 'nan') AS cleaned,
        CASE upper(right(stripped, 1)) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END AS factor,
        CASE WHEN column_name LIKE '%count' THEN regexp_replace(
            replace(CASE WHEN factor > 1 THEN left(stripped, -1) ELSE stripped END, ',', ''),
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') END AS digits
    FROM trimmed
), numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN trunc(TRY_CAST(digits AS DOUBLE) * factor) END AS scaled,
        CASE WHEN regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN stripped END AS plain,
        CASE WHEN regexp_full_match(stripped, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            AND left(stripped, 4) BETWEEN '1678' AND '2261' THEN TRY_CAST(stripped AS TIMESTAMP) END AS as_time
    FROM pieces
)
SELECT feed, row_no, batch_at, column_name, raw, missing, cleaned, left(cleaned, 255) AS cut, as_time,
    CASE WHEN coalesce(stripped, '') = '' THEN 0
        WHEN scaled >= -(2 ** 63) AND scaled < 2 ** 63 THEN scaled::BIGINT END AS as_count,
    CASE WHEN missing OR abs(TRY_CAST(plain AS DOUBLE)) < 0.004 THEN 0
        ELSE TRY_CAST(plain AS DECIMAL(12, 2)) END::DECIMAL(12, 2) AS as_length,
    TRY_CAST(split_part(lower(plain), 'e', 1) AS DOUBLE) < 0 AS below_zero
FROM numbers
