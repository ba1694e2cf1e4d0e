WITH features AS (FROM ${feature_table} WHERE split = 'train'),
listed AS (
    SELECT
        [*COLUMNS(* EXCLUDE (area_id, split, ts))] AS cells,
        [UNPACK(alias(COLUMNS(* EXCLUDE (area_id, split, ts))))] AS names
    FROM features
), firsts AS (SELECT *, unnest(range(1, len(cells))) AS a FROM listed),
pairs AS (
    SELECT names[a] AS column_a, cells[a] AS x, unnest(names[a + 1:]) AS column_b, unnest(cells[a + 1:]) AS y
    FROM firsts
)
SELECT
    column_a, column_b, count(x + y) AS n_rows,
    CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
