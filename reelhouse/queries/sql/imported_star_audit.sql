WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id, version ORDER BY row_no) > 1 AS is_repeat
    FROM imported_channels
    WHERE channel_id IS NOT NULL AND version IS NOT NULL
), ordered AS (
    SELECT *, lag(version) OVER timeline AS last_version, lag(effective_end) OVER timeline AS last_end,
        lead(version) OVER timeline IS NULL AS is_last
    FROM versions
    WHERE NOT is_repeat
    WINDOW timeline AS (PARTITION BY channel_id ORDER BY version)
), faults AS (
    SELECT 'channels' AS table_name, row_no, unnest([
        if(version <> coalesce(last_version::BIGINT, 0) + 1, 'version_out_of_sequence', NULL),
        if(effective_start < last_end, 'overlaps_previous', NULL),
        if(effective_start > last_end, 'gap_after_previous', NULL),
        if(is_current IS DISTINCT FROM is_last, 'wrong_current_flag', NULL)
    ]) AS fault
    FROM ordered
    UNION ALL SELECT 'channels', row_no, 'repeated_business_key' FROM versions WHERE is_repeat
    UNION ALL SELECT 'channels', row_no, unnest([
        if(channel_sk IS NULL OR channel_id IS NULL OR version IS NULL, 'missing_key', NULL),
        if(effective_start < effective_end, NULL, 'bad_interval')
    ]) FROM imported_channels
    UNION ALL SELECT 'channels', row_no, 'repeated_surrogate_key' FROM imported_channels
    QUALIFY count(channel_sk) OVER (PARTITION BY channel_sk ORDER BY row_no) > 1
    UNION ALL SELECT 'videos', row_no, 'missing_key' FROM imported_videos WHERE video_sk IS NULL OR video_id IS NULL
    UNION ALL SELECT 'videos', row_no, 'repeated_surrogate_key' FROM imported_videos
    QUALIFY count(video_sk) OVER (PARTITION BY video_sk ORDER BY row_no) > 1
    UNION ALL SELECT 'videos', row_no, 'repeated_business_key' FROM imported_videos
    QUALIFY count(video_id) OVER (PARTITION BY video_id ORDER BY row_no) > 1
    UNION ALL SELECT 'facts', row_no, 'missing_key' FROM imported_facts
    WHERE fact_key IS NULL OR video_sk IS NULL OR channel_sk IS NULL OR batch_at IS NULL
    UNION ALL SELECT 'facts', row_no, 'repeated_surrogate_key' FROM imported_facts
    QUALIFY count(fact_key) OVER (PARTITION BY fact_key ORDER BY row_no) > 1
    UNION ALL SELECT 'facts', row_no, 'repeated_business_key' FROM imported_facts WHERE batch_at IS NOT NULL
    QUALIFY count(video_sk) OVER (PARTITION BY video_sk, batch_at ORDER BY row_no) > 1
    UNION ALL SELECT 'facts', row_no, 'orphan_video_sk' FROM imported_facts ANTI JOIN imported_videos USING (video_sk)
    WHERE video_sk IS NOT NULL
    UNION ALL SELECT 'facts', row_no, 'orphan_channel_sk'
    FROM imported_facts ANTI JOIN imported_channels USING (channel_sk)
    WHERE channel_sk IS NOT NULL
)
SELECT * FROM faults WHERE fault IS NOT NULL
