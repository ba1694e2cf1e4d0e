WITH totals AS (
    SELECT
        area_id, split, ts, wall, forecast_wind_offshore + forecast_wind_onshore AS forecast_wind,
        solar, wind_offshore + wind_onshore AS wind, consumption_actual, COLUMNS('_up|_down')
    FROM ${distinct_main}
)
SELECT
    area_id, split, ts, count(*) OVER history AS n_history,
    COLUMNS(* EXCLUDE (area_id, split, ts, wall))
        / nullif(avg(COLUMNS(* EXCLUDE (area_id, split, ts, wall))) OVER history + 0.1, 0)
FROM totals
WINDOW history AS (
    PARTITION BY area_id, hour(wall), minute(wall)
    ORDER BY epoch_us(ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
