SELECT
    file_id, status,
    count(*) FILTER (good) AS good_lines,
    count(*) FILTER (NOT good) AS bad_lines,
    count(kept.received_at) AS kept_lines
FROM ${delivered_files}
LEFT JOIN ${delivered_lines} USING (file_id)
LEFT JOIN ${kept_lines} AS kept USING (file_id, line_no)
GROUP BY ALL
