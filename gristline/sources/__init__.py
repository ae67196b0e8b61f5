"""Readers and writers for tables, files and small documents on any Hadoop file system."""
