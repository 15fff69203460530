WITH compared AS (
    SELECT n.video_id, n.batch_at, o.batch_at IS NULL AS is_new, coalesce(n.grab_date < o.grab_date, false) AS is_late,
        concat_ws(',',
            CASE WHEN n.title IS DISTINCT FROM o.title THEN 'title' END,
            CASE WHEN n.description IS DISTINCT FROM o.description THEN 'description' END,
            CASE WHEN n.length IS DISTINCT FROM o.length THEN 'length' END,
            CASE WHEN n.views_count IS DISTINCT FROM o.views_count THEN 'views_count' END,
            CASE WHEN n.keywords IS DISTINCT FROM o.keywords THEN 'keywords' END,
            CASE WHEN n.likes_count IS DISTINCT FROM o.likes_count THEN 'likes_count' END,
            CASE WHEN n.category_id IS DISTINCT FROM o.category_id THEN 'category_id' END,
            CASE WHEN n.dislikes_count IS DISTINCT FROM o.dislikes_count THEN 'dislikes_count' END,
            CASE WHEN n.user_id IS DISTINCT FROM o.user_id THEN 'user_id' END,
            CASE WHEN n.is_live_content IS DISTINCT FROM o.is_live_content THEN 'is_live_content' END,
            CASE WHEN n.channel_id IS DISTINCT FROM o.channel_id THEN 'channel_id' END,
            CASE WHEN n.grab_date IS DISTINCT FROM o.grab_date THEN 'grab_date' END) AS differing
    FROM stage_videos n
    ASOF LEFT JOIN stage_videos o ON n.video_id = o.video_id AND n.batch_at > o.batch_at
)
SELECT video_id, batch_at,
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS operation,
    CASE WHEN is_new THEN '' ELSE differing END AS changed_columns, is_late
FROM compared
