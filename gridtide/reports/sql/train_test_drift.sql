WITH shares AS (
    SELECT
        area_id, measure, split, value,
        count(*) FILTER (split = 'train') OVER up_to / count(*) FILTER (split = 'train') OVER whole AS train_share,
        count(*) FILTER (split = 'test') OVER up_to / count(*) FILTER (split = 'test') OVER whole AS test_share
    FROM ${distinct_main} UNPIVOT (value FOR measure IN (COLUMNS('solar|wind|consumption|_up|_down|imbalance')))
    WINDOW whole AS (PARTITION BY area_id, measure), up_to AS (PARTITION BY area_id, measure ORDER BY value)
)
SELECT
    area_id, measure,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
    avg(value) FILTER (split = 'train') AS mean_train, avg(value) FILTER (split = 'test') AS mean_test,
    max(abs(train_share - test_share)) AS distance
FROM shares
GROUP BY ALL
HAVING n_train > 0 AND n_test > 0
