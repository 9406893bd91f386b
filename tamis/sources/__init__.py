"""Readers and writers: the export table, semicolon export lines, CSV folders and partitioned tables."""
from tamis.sources.export import null_missing_values, read_export, read_export_csv

__all__ = [
    "null_missing_values", "read_export", "read_export_csv",
    
]
