-- Every delivery with its lines, its header, the columns that it must name, and its status.
SELECT
    *,
    string_split(replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines,
    string_split(lines[1], ',') AS header,
    CASE file_name
        WHEN 'main.csv' THEN [
            'ts', 'solar', 'wind_offshore', 'wind_onshore', 'forecast_wind_offshore', 'forecast_wind_onshore',
            'consumption_actual', 'prl_up', 'prl_down', 'afrr_up', 'afrr_down', 'mfrr_up', 'mfrr_down', 'imbalance']
        WHEN 'frequency.csv' THEN ['ts', 'va']
        WHEN 'indicator.csv' THEN ['ts', 'indicator']
    END AS required,
    CASE
        WHEN required IS NULL THEN 'ignored'
        WHEN list_sort([name FOR name IN header IF list_contains(required, name)]) = list_sort(required) THEN 'loaded'
        ELSE 'rejected'
    END AS status
FROM csv_files
