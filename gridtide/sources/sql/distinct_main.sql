-- Quarter-hour rows without copies and with null for every missing value; "wall" is the local time.
SELECT DISTINCT
    area_id, split, ts,
    CASE WHEN isfinite(COLUMNS('solar|wind|consumption|_up|_down|imbalance'))
        THEN COLUMNS('solar|wind|consumption|_up|_down|imbalance') END,
    received_at,
    timezone('Europe/Zurich', ts) AS wall
FROM grid_main
