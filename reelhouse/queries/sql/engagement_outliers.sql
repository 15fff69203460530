WITH quartiles AS (
    SELECT category_id, list(engagement_rate ORDER BY engagement_rate) AS rates,
        rates[(count(*) + 3) // 4] AS lower_quartile, rates[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM video_catalog
    WHERE engagement_rate IS NOT NULL
    GROUP BY category_id
)
SELECT video_id, category_id, views_count, engagement_rate, lower_quartile, upper_quartile
FROM video_catalog
JOIN quartiles USING (category_id)
WHERE engagement_rate > upper_quartile + 3 * (upper_quartile - lower_quartile)
