SELECT
    area_id, split, column_name,
    count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_missing, avg(value) AS fill_value
FROM ${unfilled_features}
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (area_id, split, ts))))
GROUP BY ALL
