SELECT
    files.file_name, files.area_id, files.split,
    count(DISTINCT file_id) AS n_files, count(*) FILTER (status = 'rejected') AS n_rejected,
    count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
    count(DISTINCT ts) FILTER (good) AS n_instants, max(ts) FILTER (good) AS last_ts
FROM ${delivered_files} AS files
LEFT JOIN ${delivered_lines} USING (file_id)
WHERE status != 'ignored'
GROUP BY ALL
