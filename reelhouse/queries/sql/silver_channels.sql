SELECT * FROM stage_channels QUALIFY batch_at = max(batch_at) OVER (PARTITION BY channel_id)
