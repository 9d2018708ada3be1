"""Table schemas, readers, catalog operations, sinks and small file-system helpers."""
