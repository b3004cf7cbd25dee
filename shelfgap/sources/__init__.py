"""I/O for input data, tables, exchange files and snapshots."""
