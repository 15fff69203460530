SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY views_count DESC, video_id))::INT AS place,
    video_id, coalesce(title, 'N/A') AS title, views_count
FROM video_catalog
QUALIFY place <= 10
