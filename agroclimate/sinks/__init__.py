"""Writers: Parquet tables, single CSV files, catalog tables and JDBC targets."""
