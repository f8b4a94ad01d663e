"""Column expressions over keys, CSV text and field types."""
