SELECT * FROM silver_videos
