WITH constraints(feed, column_name, constraint_type, parent) AS (VALUES
    ('channels', 'id', 'not_null', NULL), ('videos', 'id', 'not_null', NULL), ('comments', 'id', 'not_null', NULL),
    ('channels', 'id', 'primary_key', NULL), ('videos', 'id', 'primary_key', NULL),
    ('comments', 'id', 'primary_key', NULL),
    ('channels', 'name', 'max_length', NULL), ('videos', 'title', 'max_length', NULL),
    ('comments', 'authorname', 'max_length', NULL), ('comments', 'publishedtime', 'max_length', NULL),
    ('videos', 'channelid', 'foreign_key', 'channels'), ('comments', 'videoid', 'foreign_key', 'videos'),
    ('videos', 'viewscount', 'non_negative', NULL), ('comments', 'likecount', 'non_negative', NULL)
), ids AS (
    SELECT DISTINCT feed AS parent, cleaned, true AS known FROM feed_cells WHERE column_name = 'id'
)
SELECT feed, column_name, constraint_type, CASE constraint_type
    WHEN 'not_null' THEN count(row_no) - count(cleaned)
    WHEN 'primary_key' THEN count(cleaned) - count(DISTINCT (batch_at, cleaned)) FILTER (cleaned IS NOT NULL)
    WHEN 'max_length' THEN count(*) FILTER (length(cleaned) > 255)
    WHEN 'foreign_key' THEN count(cleaned) - count(known)
    ELSE count(*) FILTER (as_count < 0) END AS violations
FROM constraints
LEFT JOIN feed_cells USING (feed, column_name)
LEFT JOIN ids USING (parent, cleaned)
GROUP BY feed, column_name, constraint_type
