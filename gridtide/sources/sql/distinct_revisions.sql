-- Revisions without copies. A withdrawal has no figures.
SELECT DISTINCT
    revision_id, area_id, split, ts, issued_at, withdrawn,
    CASE WHEN NOT withdrawn AND isfinite(COLUMNS('solar|wind|consumption|_up|_down|imbalance'))
        THEN COLUMNS('solar|wind|consumption|_up|_down|imbalance') END
FROM main_revisions
