"""Training, scoring and evaluation of imbalance models, and the baseline forecasts they are compared against."""
