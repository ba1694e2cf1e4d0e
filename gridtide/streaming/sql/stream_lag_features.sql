FROM ${lag_features}
