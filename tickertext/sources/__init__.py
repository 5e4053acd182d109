"""Declared schemas, table readers and file-format readers/writers."""
