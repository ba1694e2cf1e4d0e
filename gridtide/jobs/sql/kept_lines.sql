-- The last delivered line for each feed, series and instant.
SELECT file_id, line_no, received_at
FROM ${delivered_lines}
WHERE good
QUALIFY row_number() OVER (
    PARTITION BY file_name, area_id, split, ts ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
