WITH weekly AS (
    SELECT date_trunc('week', g.grab_date)::DATE AS week_start, coalesce(category_id, 'UNKNOWN') AS category_id,
        video_id, sum(views_gained)::BIGINT AS views_gained
    FROM video_growth g
    JOIN silver_videos USING (video_id)
    GROUP BY ALL
)
SELECT week_start, category_id,
    (row_number() OVER (PARTITION BY week_start, category_id ORDER BY views_gained DESC, video_id))::INT AS place,
    video_id, views_gained
FROM weekly
WHERE views_gained > 0
QUALIFY place <= 5
