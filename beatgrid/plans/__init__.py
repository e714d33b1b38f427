"""Analysis plans. Each takes a SparkSession and a City or its directory path, and returns a DataFrame."""
