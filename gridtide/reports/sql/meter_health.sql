WITH steps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY area_id, split, meter_id ORDER BY ts) AS step
    FROM (SELECT DISTINCT area_id, split, meter_id, ts FROM grid_frequency)
), usual AS (
    SELECT area_id, split, meter_id, step AS usual_step_us
    FROM steps
    WHERE step IS NOT NULL
    GROUP BY area_id, split, meter_id, step
    QUALIFY row_number() OVER (PARTITION BY area_id, split, meter_id ORDER BY count(*) DESC, step) = 1
)
SELECT
    area_id, split, meter_id, count(*) AS n_rows, count(DISTINCT ts) AS n_instants,
    usual_step_us, max(step) AS longest_step_us,
    count(DISTINCT ts) FILTER (step > 3 * usual_step_us) AS n_outages,
    count(*) FILTER (received_at > ts + INTERVAL 5 MINUTE) AS n_late,
    max(epoch_us(received_at) - epoch_us(ts)) AS max_delay_us
FROM grid_frequency
JOIN steps USING (area_id, split, meter_id, ts)
LEFT JOIN usual USING (area_id, split, meter_id)
GROUP BY ALL
