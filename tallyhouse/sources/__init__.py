"""Data I/O: extract schemas, staging, CSV files, table storage and scratch space."""
