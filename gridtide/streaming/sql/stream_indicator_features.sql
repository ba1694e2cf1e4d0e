FROM ${indicator_features}
