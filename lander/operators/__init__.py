"""DataFrame operators: columns, set operations, audits, landing checks, notifications."""
