SELECT feed, row_no, as_time AS grab_date, max(as_time) OVER (PARTITION BY feed) AS next_mark
FROM feed_cells
LEFT JOIN (SELECT feed, max(last_loaded) AS mark FROM load_marks GROUP BY feed) USING (feed)
WHERE column_name = 'grabdate' AND (mark IS NULL OR as_time > mark)
