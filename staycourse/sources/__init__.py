"""Table readers and writers for Parquet, CSV, JDBC and the shared working directory."""
