SELECT row_no, c['length'].as_length AS length, c['length'].as_length IS NULL AS length_failed,
    c['grabdate'].as_time AS grab_date, grab_date IS NULL AND NOT c['grabdate'].missing AS date_failed,
    coalesce(lower(c['islivecontent'].cleaned) = 'true', false) AS is_live_content
FROM feed_rows
WHERE feed = 'videos'
