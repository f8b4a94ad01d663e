"""Ready-to-run jobs, each a function of (spark, folder of landing tables)."""
