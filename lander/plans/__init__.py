"""The table store and the load jobs built on it."""
