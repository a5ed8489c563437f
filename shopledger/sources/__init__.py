"""Reading and writing tables: typed Parquet scans, appends, CSV reports, JDBC."""
