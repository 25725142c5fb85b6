"""Data I/O: explicit schemas, input tables, file access and the persistent store."""
