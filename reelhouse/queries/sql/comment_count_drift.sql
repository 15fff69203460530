SELECT video_id, s.batch_at AS snapshot_batch_at, comments_count AS reported_comments,
    count(comment_id) AS current_comments, count(comment_id) - comments_count AS drift
FROM latest_video_snapshot s
LEFT JOIN silver_comments USING (video_id)
GROUP BY video_id, s.batch_at, comments_count
HAVING drift <> 0
