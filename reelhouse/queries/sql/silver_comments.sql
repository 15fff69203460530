SELECT * FROM stage_comments QUALIFY batch_at = max(batch_at) OVER (PARTITION BY comment_id)
