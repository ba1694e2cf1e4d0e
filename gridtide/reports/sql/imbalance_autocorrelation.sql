WITH labels AS (SELECT area_id, split, ts, imbalance FROM ${distinct_main} WHERE imbalance IS NOT NULL),
shifted AS (
    SELECT area_id, split, ts + to_minutes(15 * lag_slots) AS ts, lag_slots, imbalance AS earlier
    FROM (SELECT *, CAST(unnest(range(1, 97)) AS INTEGER) AS lag_slots FROM labels)
)
SELECT
    area_id, split, lag_slots, count(*) AS n_pairs,
    CASE WHEN min(earlier) < max(earlier) AND min(imbalance) < max(imbalance)
        THEN corr(earlier, imbalance) END AS correlation
FROM labels
JOIN shifted USING (area_id, split, ts)
GROUP BY ALL
