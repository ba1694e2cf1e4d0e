WITH errors AS (
    SELECT
        area_id, split, CAST(date_trunc('month', wall) AS DATE) AS local_month,
        forecast_wind_offshore - wind_offshore AS offshore,
        forecast_wind_onshore - wind_onshore AS onshore,
        (forecast_wind_offshore + forecast_wind_onshore) - (wind_offshore + wind_onshore) AS total
    FROM ${distinct_main}
)
SELECT
    area_id, split, local_month, wind_kind,
    count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors UNPIVOT (miss FOR wind_kind IN (offshore, onshore, total))
GROUP BY ALL
