"""I/O for tables with explicit schemas, catalog namespaces, feed files and scratch storage."""
