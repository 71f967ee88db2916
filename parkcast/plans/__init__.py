"""The jobs: each takes a SparkSession and the folder of tables and returns a DataFrame."""
