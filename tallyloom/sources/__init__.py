"""Readers and writers for files and tables. Paths may be on any file system Spark can access."""
