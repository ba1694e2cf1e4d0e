WITH merged AS ${merge_main_revisions},
earlier AS (SELECT area_id, split, ts, [*COLUMNS(* EXCLUDE (area_id, split, ts))] AS was FROM ${lag_features}),
later AS (
    WITH grid_main AS (SELECT *, ts AS received_at FROM merged)
    SELECT area_id, split, ts, [*COLUMNS(* EXCLUDE (area_id, split, ts))] AS now FROM ${lag_features}
)
SELECT
    area_id, split, ts,
    CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    CASE WHEN change_kind = 'update'
        THEN CAST(len([i FOR i IN range(1, 43) IF was[i] IS DISTINCT FROM now[i]]) AS INTEGER) END AS n_changed
FROM earlier
FULL JOIN later USING (area_id, split, ts)
WHERE n_changed IS DISTINCT FROM 0
