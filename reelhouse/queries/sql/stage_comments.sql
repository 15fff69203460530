SELECT comment_id, c['text'].cleaned AS text, c['authorname'].cut AS author_name,
    c['authorchannelid'].cut AS author_channel_id, c['publishedtime'].cleaned AS published_time,
    c['likecount'].as_count AS like_count, c['videoid'].cut AS video_id, c['grabdate'].as_time AS grab_date, batch_at
FROM feed_rows
JOIN validate_comments USING (row_no, batch_at)
WHERE feed = 'comments' AND reject_reason = ''
