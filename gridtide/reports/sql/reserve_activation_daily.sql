SELECT
    area_id, split, CAST(wall AS DATE) AS local_date, product,
    count(*) AS n_rows, count(*) FILTER (up > 0 OR down > 0) AS n_active,
    sum(up) / 4 AS up_mwh, sum(down) / 4 AS down_mwh, max(up) AS peak_up, max(down) AS peak_down
FROM (
    SELECT
        *, unnest(['prl', 'afrr', 'mfrr']) AS product,
        unnest([prl_up, afrr_up, mfrr_up]) AS up, unnest([prl_down, afrr_down, mfrr_down]) AS down
    FROM ${distinct_main})
GROUP BY ALL
