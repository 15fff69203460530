WITH comments AS (
    SELECT row_no AS comment_row_no, c['videoid'].cut AS video_id, c['grabdate'].as_time AS comment_grab_date
    FROM feed_rows WHERE feed = 'comments'
), videos AS (
    SELECT row_no AS video_row_no, id AS video_id, c['grabdate'].as_time AS video_grab_date
    FROM feed_rows WHERE feed = 'videos'
)
SELECT comment_row_no, video_row_no, video_id, comment_grab_date, video_grab_date
FROM comments
JOIN videos USING (video_id)
WHERE abs(epoch_us(comment_grab_date) - epoch_us(video_grab_date)) <= 86400000000
