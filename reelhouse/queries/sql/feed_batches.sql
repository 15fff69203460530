SELECT batch_at FROM channel_feed
UNION SELECT batch_at FROM video_feed
UNION SELECT batch_at FROM comment_feed
