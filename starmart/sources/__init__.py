"""I/O for Parquet directories, versioned tables, the catalog, CSV files and SQL databases."""
