"""Reports on the inputs and features. Each takes a SparkSession and an input location."""
