WITH winners AS ${winning_revisions}
SELECT * EXCLUDE (received_at, wall) FROM ${distinct_main} ANTI JOIN winners USING (area_id, split, ts)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, withdrawn, n_revisions) FROM winners WHERE NOT withdrawn
