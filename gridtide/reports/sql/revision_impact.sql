WITH linked AS (
    SELECT *, lag(imbalance) OVER (PARTITION BY area_id, split, ts ORDER BY version_no) AS replaced
    FROM ${main_version_history}
)
SELECT
    area_id,
    CASE
        WHEN valid_from <= ts + INTERVAL 1 HOUR THEN 'within an hour'
        WHEN valid_from <= ts + INTERVAL 24 HOUR THEN 'within a day'
        WHEN valid_from <= ts + INTERVAL 168 HOUR THEN 'within a week'
        ELSE 'later'
    END AS age,
    count(*) AS n_revisions, count(*) FILTER (withdrawn) AS n_withdrawn,
    count(*) FILTER (imbalance * replaced < 0) AS n_sign_flips,
    avg(abs(imbalance - replaced)) AS mean_abs_change, max(abs(imbalance - replaced)) AS max_abs_change
FROM linked
WHERE revision_id IS NOT NULL
GROUP BY ALL
