SELECT
    file_id, line_no, area_id, split, ts,
    numbers[1] AS solar, numbers[2] AS wind_offshore, numbers[3] AS wind_onshore,
    numbers[4] AS forecast_wind_offshore, numbers[5] AS forecast_wind_onshore, numbers[6] AS consumption_actual,
    numbers[7] AS prl_up, numbers[8] AS prl_down, numbers[9] AS afrr_up, numbers[10] AS afrr_down,
    numbers[11] AS mfrr_up, numbers[12] AS mfrr_down, numbers[13] AS imbalance
FROM ${delivered_lines}
WHERE good AND file_name = 'main.csv'
