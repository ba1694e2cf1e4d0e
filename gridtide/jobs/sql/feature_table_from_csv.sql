WITH kept AS ${kept_lines},
grid_main AS (FROM ${load_main_csv} JOIN kept USING (file_id, line_no)),
grid_frequency AS (SELECT *, 0 AS meter_id FROM ${load_frequency_csv} JOIN kept USING (file_id, line_no)),
grid_indicator AS (FROM ${load_indicator_csv} JOIN kept USING (file_id, line_no))
FROM ${feature_table}
