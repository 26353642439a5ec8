"""Writing targets: full-refresh Parquet tables, JDBC tables, staged CSV folders, file copies."""
