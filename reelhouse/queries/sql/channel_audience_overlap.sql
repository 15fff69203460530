WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size
    FROM (SELECT DISTINCT channel_id, author_channel_id FROM channel_visits)
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_authors,
    a.size AS audience_a, b.size AS audience_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a
JOIN audiences b ON a.author_channel_id = b.author_channel_id AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING count(*) >= 3 AND 10 * count(*) >= a.size + b.size - count(*)
