"""Data sources and sinks: Parquet folders, text files, relational databases and Kafka."""
