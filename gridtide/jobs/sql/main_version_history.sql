WITH versions AS (
    SELECT area_id, split, ts, NULL AS revision_id, false AS withdrawn, imbalance, received_at AS valid_from
    FROM ${distinct_main}
    UNION ALL
    SELECT area_id, split, ts, revision_id, withdrawn, imbalance, issued_at FROM ${distinct_revisions}
)
SELECT
    area_id, split, ts, CAST(row_number() OVER slot AS INTEGER) AS version_no,
    revision_id, withdrawn, imbalance, valid_from,
    CASE WHEN lead(valid_from) OVER slot IS NOT NULL
        THEN greatest(valid_from, lead(valid_from) OVER slot) END AS valid_to
FROM versions
WINDOW slot AS (PARTITION BY area_id, split, ts ORDER BY revision_id IS NOT NULL, valid_from, revision_id)
