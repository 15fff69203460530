WITH scrapes AS (
    SELECT * FROM stage_videos
    WHERE grab_date IS NOT NULL
    QUALIFY batch_at = max(batch_at) OVER (PARTITION BY video_id, grab_date)
)
SELECT n.video_id, n.grab_date, n.batch_at, o.grab_date AS previous_grab_date,
    n.views_count - o.views_count AS views_gained, n.likes_count - o.likes_count AS likes_gained,
    views_gained / ((epoch_us(n.grab_date) - epoch_us(o.grab_date)) / 86400e6) AS views_per_day
FROM scrapes n
ASOF JOIN scrapes o ON n.video_id = o.video_id AND n.grab_date > o.grab_date
