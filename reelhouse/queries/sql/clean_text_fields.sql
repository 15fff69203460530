SELECT row_no, id AS comment_id, c['text'].cleaned AS text, c['authorname'].cut AS author_name,
    c['publishedtime'].cleaned AS published_time,
    coalesce(length(c['id'].cleaned) > 255 OR length(c['authorname'].cleaned) > 255, false) AS was_cut
FROM feed_rows
WHERE feed = 'comments'
