SELECT
    area_id, split, predictor, count(forecast - imbalance) AS n_rows,
    avg(pow(forecast - imbalance, 2)) AS mse, avg(abs(forecast - imbalance)) AS mae, sqrt(mse) AS rmse
FROM (SELECT area_id, split, imbalance, 0e0 AS zero, COLUMNS('imbalance_(delayed_.)') AS "\1" FROM ${lag_features})
UNPIVOT INCLUDE NULLS (forecast FOR predictor IN (zero, delayed_0, delayed_1, delayed_2, delayed_3))
GROUP BY area_id, split, predictor
