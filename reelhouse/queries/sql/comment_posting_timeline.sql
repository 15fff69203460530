WITH ages AS (
    SELECT *, regexp_extract(
        translate(published_time, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '^([0-9]{1,3}) (second|minute|hour|day|week|month|year)s? ago(?: \(edited\))?$', ['amount', 'unit']) AS age
    FROM silver_comments
), posted AS (
    SELECT video_id, like_count, (grab_date - to_seconds(TRY_CAST(age.amount AS BIGINT) * CASE age.unit
        WHEN 'second' THEN 1 WHEN 'minute' THEN 60 WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400
        WHEN 'week' THEN 604800 WHEN 'month' THEN 2592000 WHEN 'year' THEN 31536000 END))::DATE AS written
    FROM ages
)
SELECT coalesce(category_id, 'UNKNOWN') AS category_id, CASE WHEN year(written) >= 1900 THEN written END AS posted_date,
    count(*) AS comments, TRY_CAST(sum(like_count) AS BIGINT) AS total_likes
FROM posted
LEFT JOIN silver_videos USING (video_id)
GROUP BY ALL
