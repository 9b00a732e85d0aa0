"""I/O for Parquet tables, CSV input files, committed outputs and scratch directories."""
