-- The revision that counts for each slot, and how many there are.
SELECT *, count(*) OVER slot AS n_revisions
FROM ${distinct_revisions}
WINDOW slot AS (PARTITION BY area_id, split, ts)
QUALIFY row_number() OVER (slot ORDER BY issued_at DESC, revision_id DESC) = 1
