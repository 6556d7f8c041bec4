"""PySpark jobs for broadcast logs, web logs, books and delimited files."""

__version__ = "0.1.0"
