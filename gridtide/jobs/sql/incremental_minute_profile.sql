WITH batches AS (
    SELECT
        CAST(date_trunc('month', timezone('Europe/Zurich', received_at)) AS DATE) AS batch_month,
        area_id, split, CAST(minute(wall) AS INTEGER) AS minute, count(*) AS n_new, sum(deviation) AS total
    FROM ${frequency_readings}
    WHERE va IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (total),
    CAST(sum(n_new) OVER so_far AS BIGINT) AS n_values,
    sum(total) OVER so_far / n_values AS mean_deviation
FROM batches
WINDOW so_far AS (PARTITION BY area_id, split, minute ORDER BY batch_month)
