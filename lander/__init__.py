"""lander: land partner CSV drops into one accumulated Parquet table with Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and record
assembly), ``operators`` (DataFrame operators), ``plans`` (table store and load
jobs), ``streaming`` (Structured Streaming jobs), ``ml`` (learning jobs) and
``jobs`` (ready-to-run jobs over a folder of the landing tables).
"""
