"""I/O for tables, CSV files, published results and the shared workspace."""
