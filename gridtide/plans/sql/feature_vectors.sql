SELECT area_id, split, ts, imbalance AS label, [*COLUMNS(* EXCLUDE (area_id, split, ts, imbalance))] AS features
FROM ${feature_table}
