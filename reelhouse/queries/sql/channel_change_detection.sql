WITH compared AS (
    SELECT n.channel_id, n.batch_at, o.batch_at IS NULL AS is_new,
        NOT is_new AND n.name IS DISTINCT FROM o.name AS name_changed,
        NOT is_new AND n.keywords IS DISTINCT FROM o.keywords AS keywords_changed,
        NOT is_new AND n.tags IS DISTINCT FROM o.tags AS tags_changed,
        o.name AS old_name, n.name AS new_name
    FROM stage_channels n
    ASOF LEFT JOIN stage_channels o ON n.channel_id = o.channel_id AND n.batch_at > o.batch_at
)
SELECT channel_id, batch_at,
    CASE WHEN is_new THEN 'new' WHEN name_changed OR keywords_changed OR tags_changed THEN 'changed'
        ELSE 'unchanged' END AS change_type,
    name_changed, keywords_changed, tags_changed, old_name, new_name
FROM compared
