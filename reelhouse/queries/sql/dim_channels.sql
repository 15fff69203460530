SELECT channel_sk, channel_id, version, name, keywords, tags,
    strftime(effective_start, '%Y-%m-%d %H:%M:%S') AS effective_start,
    strftime(effective_end, '%Y-%m-%d %H:%M:%S') AS effective_end, is_current
FROM channel_versions
