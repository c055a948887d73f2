"""I/O for input tables, partitioned layers, the catalog and shared scratch storage."""
