"""Column-level operators: keep, drop, add, stamp, rename and clean columns."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lander.schemas import LOAD_TIME, RANK


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*names)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove the named columns, keeping the order of the rest; absent names are ignored."""
    return df.drop(*names)


def add_literal(df: DataFrame, name: str, value) -> DataFrame:
    """Append a constant column."""
    return df.withColumn(name, F.lit(value))


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """The time to stamp a load with: ``at`` when pinned, else now (UTC)."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def stamp_ingest_time(df: DataFrame, at: dt.datetime | None = None, name: str = LOAD_TIME) -> DataFrame:
    """Give every row the same load time.

    The value is fixed when the plan is built, not per action, so every later read
    of the output (and every retried task) sees the same value.
    """
    return df.withColumn(name, F.lit(load_time(at)).cast("timestamp"))


def rename_index(df: DataFrame, old: str = RANK, new: str = "row_id") -> DataFrame:
    """Rename the rank column in place."""
    return df.withColumnRenamed(old, new)


def clean_name(name: str) -> str:
    """Strip outer spaces and double quotes; spaces and parentheses become ``_``."""
    return re.sub(r"[ ()]", "_", name.strip(' "'))


def clean_name_col(name: Column) -> Column:
    """The same clean-up as :func:`clean_name`, as a column expression."""
    stripped = F.regexp_replace(name, r'^[ "]+|[ "]+$', "")
    return F.translate(stripped, " ()", "___")


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` with :func:`clean_name`."""
    return df.toDF(*[clean_name(c) for c in df.columns])
