WITH tagged AS (
    SELECT DISTINCT video_id, current_channel_id, views_count, lower(regexp_replace(
        unnest(string_split(keywords, ',')), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS keyword
    FROM video_catalog
)
SELECT keyword, count(*) AS videos, count(DISTINCT current_channel_id) AS channels,
    TRY_CAST(sum(views_count) AS BIGINT) AS total_views,
    first(video_id ORDER BY views_count DESC, video_id) AS top_video_id
FROM tagged
WHERE keyword <> ''
GROUP BY keyword
