WITH channels AS (
    SELECT * FROM dump_keys WHERE feed = 'channels'
), videos AS (
    SELECT * FROM dump_keys WHERE feed = 'videos' AND parent IN (SELECT id FROM channels)
), comments AS (
    SELECT * FROM dump_keys WHERE feed = 'comments' AND parent IN (SELECT id FROM videos)
)
SELECT feed, row_no, row_number() OVER (PARTITION BY feed ORDER BY batch_at, row_no) AS seed_position,
    CASE WHEN seed_position <= trunc(count(*) OVER (PARTITION BY feed) * 0.7::DOUBLE) THEN 'initial'
        ELSE 'incremental' END AS batch_type
FROM (FROM channels UNION ALL FROM videos UNION ALL FROM comments)
