SELECT video_id, (row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC, comment_id))::INT AS place,
    comment_id, author_name, text, like_count, count(*) OVER (PARTITION BY video_id) AS video_comments
FROM silver_comments
SEMI JOIN silver_videos USING (video_id)
QUALIFY place <= 3
