"""Set operations with bag semantics, in DataFrame and SQL form.

``union_all`` .. ``sql_except_all`` match columns by position, as SQL does.
``new_rows`` and ``merge_distinct`` align the two sides by name first.  Every
difference keeps multiplicities: a row ``m`` times on the left and ``n`` times on
the right survives ``max(m - n, 0)`` times, and two nulls count as equal.  Catalyst
plans ``EXCEPT ALL`` as a union, a partial-then-final aggregate on the whole row
and a row replication, so duplicated rows collapse map-side before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.schemas import CATEGORY, LOAD_TIME, RANK

IGNORED_FOR_IDENTITY = [RANK, LOAD_TIME]


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.exceptAll(b)


def sql_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame under its keyword as a temp view (replacing it) and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def sql_except_all(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """``a EXCEPT ALL b`` written in SQL over two freshly named views."""
    tag = uuid.uuid4().hex[:8]
    left, right = f"except_left_{tag}", f"except_right_{tag}"
    return sql_view(
        spark, f"SELECT * FROM {left} EXCEPT ALL SELECT * FROM {right}", **{left: a, right: b}
    )


def _aligned(batch: DataFrame, table: DataFrame, ignore: list[str]) -> tuple[DataFrame, DataFrame]:
    left = batch.drop(*ignore)
    right = table.drop(*ignore)
    missing = set(left.columns) ^ set(right.columns)
    if missing:
        raise ValueError(f"batch and table columns differ: {sorted(missing)}")
    return left, right.select(*left.columns)


def new_rows(
    batch: DataFrame,
    table: DataFrame,
    ignore: list[str] | None = None,
    categories: list[str] | None = None,
) -> DataFrame:
    """Rows of ``batch`` the table does not hold yet, as a multiset difference.

    Rank and load time are ignored; the category is compared, so the stored side is
    first cut down to the batch's categories (a pushed-down filter when they are
    given, a semi join on the batch's categories otherwise).
    """
    left, right = _aligned(batch, table, ignore if ignore is not None else IGNORED_FOR_IDENTITY)
    if CATEGORY in left.columns:
        if categories is not None:
            right = right.where(F.col(CATEGORY).isin(categories))
        else:
            right = right.join(left.select(CATEGORY).distinct(), CATEGORY, "left_semi").select(
                *left.columns
            )
    return left.exceptAll(right)


def merge_distinct(batch: DataFrame, table: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """Distinct rows of batch and table together, load time and rank ignored."""
    left, right = _aligned(batch, table, ignore if ignore is not None else IGNORED_FOR_IDENTITY)
    return left.unionByName(right).distinct()
