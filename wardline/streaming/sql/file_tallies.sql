SELECT
    file_id,
    feed,
    count(*) FILTER (status = 'loaded') AS n_loaded,
    count(*) FILTER (status <> 'loaded') AS n_rejected,
    min(line_no) FILTER (status <> 'loaded') AS first_bad_line
FROM landed_lines LEFT JOIN {{judged_lines}} USING (file_id, line_no, feed)
GROUP BY file_id, feed
