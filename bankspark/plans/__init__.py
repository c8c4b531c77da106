"""The bank's reports and jobs. Each entry point takes a SparkSession and a data directory and returns a DataFrame."""
