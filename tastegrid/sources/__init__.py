"""I/O for Parquet tables, incoming CSV files, SQL views and atomically updated tables."""
