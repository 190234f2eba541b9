"""Table sinks for Parquet directories, relational databases and the Spark catalog."""
