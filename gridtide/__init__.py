"""Features, models and monitoring for predicting power-grid imbalance on Apache Spark."""

__version__ = "0.1.0"
