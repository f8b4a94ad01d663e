"""Readers: project tables, files, notification records and CSV records from lines."""
