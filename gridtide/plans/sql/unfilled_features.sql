-- The continuous columns of the feature table just before their nulls are filled.
FROM ${deseasonalized_main}
LEFT JOIN ${frequency_features} USING (area_id, split, ts)
LEFT JOIN ${indicator_features} USING (area_id, split, ts)
