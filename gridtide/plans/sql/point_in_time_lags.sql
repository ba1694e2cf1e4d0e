WITH main AS ${distinct_main},
asked AS (
    SELECT area_id, split, ts, i, ts - to_minutes(15 * (i + 2)) AS instant, ts + INTERVAL 5 MINUTE AS cutoff
    FROM (SELECT *, unnest(range(4)) AS i FROM main)
), answered AS (
    SELECT asked.*, IF(revision.revision_id IS NULL, original.imbalance, revision.imbalance) AS known
    FROM asked
    LEFT JOIN main AS original
        ON original.area_id = asked.area_id AND original.split = asked.split
        AND original.ts = instant AND original.received_at <= cutoff
    LEFT JOIN ${distinct_revisions} AS revision
        ON revision.area_id = asked.area_id AND revision.split = asked.split
        AND revision.ts = instant AND revision.issued_at <= cutoff
    QUALIFY row_number() OVER (
        PARTITION BY asked.area_id, asked.split, asked.ts, i ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT
    area_id, split, ts,
    max(known) FILTER (i = 0) AS imbalance_known_0, max(known) FILTER (i = 1) AS imbalance_known_1,
    max(known) FILTER (i = 2) AS imbalance_known_2, max(known) FILTER (i = 3) AS imbalance_known_3
FROM answered
GROUP BY ALL
