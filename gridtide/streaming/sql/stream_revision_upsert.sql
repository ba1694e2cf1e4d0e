SELECT
    area_id, split, ts, revision_id, withdrawn, n_revisions,
    winner.imbalance, winner.imbalance - original.imbalance AS imbalance_change
FROM ${winning_revisions} AS winner
LEFT JOIN ${distinct_main} AS original USING (area_id, split, ts)
