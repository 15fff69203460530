SELECT row_no, c['viewscount'].as_count AS views_count, c['likescount'].as_count AS likes_count,
    c['dislikescount'].as_count AS dislikes_count
FROM feed_rows
WHERE feed = 'videos'
