WITH raw AS (SELECT * EXCLUDE (received_at, wall) FROM ${distinct_main}),
filled AS (
    SELECT
        area_id, split, ts,
        coalesce(COLUMNS(* EXCLUDE (area_id, split, ts)),
            avg(COLUMNS(* EXCLUDE (area_id, split, ts))) OVER (PARTITION BY area_id, split)),
        list_count([*COLUMNS(* EXCLUDE (area_id, split, ts))]) AS n_given
    FROM raw
)
SELECT
    * EXCLUDE (n_given),
    CAST(list_count([*COLUMNS(* EXCLUDE (area_id, split, ts, n_given))]) - n_given AS INTEGER) AS n_filled
FROM filled
