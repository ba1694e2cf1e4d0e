SELECT file_id, line_no, area_id, split, ts, numbers[1] AS indicator
FROM ${delivered_lines}
WHERE good AND file_name = 'indicator.csv'
