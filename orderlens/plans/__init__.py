"""Built-in reports. Each takes a SparkSession and a shop data directory and returns a DataFrame."""
