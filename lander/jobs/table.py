"""Jobs over the stored artist table: views, set operations, rewrites, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.operators import history
from lander.operators import inspect as ins
from lander.operators import lineage
from lander.operators import setops
from lander.plans import store
from lander.plans.loads import load_batch
from lander.schemas import CATEGORY, LOAD_TIME, RANK
from lander.session import work_dir
from lander.sources import tables

# The key whose newest upload the reconciliation jobs compare with the table.
HOT_BUCKET = "landing-east-01"
HOT_KEY = "korean_top100_artist.csv"
HOT_CATEGORY = "korean"


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return tables.stored_artists(spark, root)


def copy_of_stored(spark: SparkSession, root: str, purpose: str) -> str:
    """Write the stored table to a new work folder (the table the job then changes)."""
    path = work_dir(spark, purpose) + "/artists"
    store.write_new(_stored(spark, root), path)
    return path


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root).select(CATEGORY)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root).drop(RANK, LOAD_TIME)


def filter_equals(spark: SparkSession, root: str, value: str = HOT_CATEGORY) -> DataFrame:
    return _stored(spark, root).where(F.col(CATEGORY) == value)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return ins.distinct_values(_stored(spark, root), [CATEGORY])


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    return ins.sort_rows(_stored(spark, root), ["artist_name"])


def limit_rows(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    return ins.limit_rows(_stored(spark, root), n)


def preview_top(spark: SparkSession, root: str, category: str = HOT_CATEGORY, n: int = 20) -> DataFrame:
    return ins.preview_top(_stored(spark, root).where(F.col(CATEGORY) == category), ["artist_name"], n)


def _two_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = _stored(spark, root)
    return t.where(F.col(CATEGORY) == HOT_CATEGORY), t.where(F.col("popularity") >= 90)


def union_all(spark: SparkSession, root: str) -> DataFrame:
    a, b = _two_sets(spark, root)
    return setops.union_all(a, b)


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    a, b = _two_sets(spark, root)
    return setops.union_distinct(a, b)


def _newest_hot_batch(spark: SparkSession, root: str) -> DataFrame:
    batch = load_batch(
        tables.landing_lines(spark, root), tables.landing_objects(spark, root), HOT_BUCKET, HOT_KEY
    )
    return batch.drop(LOAD_TIME)


def except_all(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of the hot category the newest file of its key no longer holds."""
    stored = _stored(spark, root).where(F.col(CATEGORY) == HOT_CATEGORY).drop(LOAD_TIME)
    return setops.except_all(stored, _newest_hot_batch(spark, root))


def sql_except_all(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest hot file not stored yet, as SQL ``EXCEPT ALL`` over two views."""
    batch = _newest_hot_batch(spark, root)
    stored = _stored(spark, root).drop(LOAD_TIME)
    return setops.sql_view(
        spark, "SELECT * FROM t0 EXCEPT ALL SELECT * FROM t_all", t0=batch, t_all=stored
    )


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest hot file the table does not hold yet."""
    return setops.new_rows(
        _newest_hot_batch(spark, root), _stored(spark, root), categories=[HOT_CATEGORY]
    )


def merge_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the newest hot file and the table, written from a snapshot."""
    table = copy_of_stored(spark, root, "merge-distinct")
    snapshot = store.table_snapshot(spark, table, table + "__snapshot")
    merged = setops.merge_distinct(_newest_hot_batch(spark, root), snapshot)
    return store.replace_contents(merged, table)


SQL_VIEW_QUERY = (
    "SELECT * FROM artists WHERE ingest_datetime >= TIMESTAMP '2026-04-01 00:00:00+00:00'"
)


def sql_view(spark: SparkSession, root: str) -> DataFrame:
    return setops.sql_view(spark, SQL_VIEW_QUERY, artists=_stored(spark, root))


def parquet_overwrite(spark: SparkSession, root: str, category: str = HOT_CATEGORY) -> DataFrame:
    """Replace the table with its own rows of one category, reading from a snapshot."""
    table = copy_of_stored(spark, root, "overwrite")
    snapshot = store.table_snapshot(spark, table, table + "__snapshot")
    return store.parquet_overwrite(snapshot.where(F.col(CATEGORY) == category), table)


def table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the table to its snapshot location; later table writes leave the copy alone."""
    table = copy_of_stored(spark, root, "snapshot")
    return store.table_snapshot(spark, table, table + "__snapshot")


def restore_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot, run a load whose second part fails in Spark, then restore what it left.

    The table then holds the load's first part and its mark; the restore acts on the mark.
    """
    table = copy_of_stored(spark, root, "restore")
    snapshot_path = table + "__snapshot"
    store.table_snapshot(spark, table, snapshot_path)
    batch = _newest_hot_batch(spark, root).withColumn(
        LOAD_TIME, F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    )
    broken = batch.withColumn("artist_name", F.raise_error(F.lit("unreadable input")).cast("string"))
    try:
        store.load_parts([batch, broken], table)
    except SparkRuntimeException:
        pass
    return store.restore_if_interrupted(spark, table, snapshot_path)


def inspect_categories(spark: SparkSession, root: str) -> DataFrame:
    return ins.inspect_categories(_stored(spark, root))


def rows_per_load(spark: SparkSession, root: str) -> DataFrame:
    return ins.rows_per_load(_stored(spark, root))


def duplicate_stored_rows(spark: SparkSession, root: str) -> DataFrame:
    return ins.duplicate_stored_rows(_stored(spark, root))


def latest_load_rows(spark: SparkSession, root: str) -> DataFrame:
    return ins.latest_load_rows(_stored(spark, root))


def latest_artist_state(spark: SparkSession, root: str) -> DataFrame:
    return ins.latest_artist_state(_stored(spark, root))


def approx_distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    return ins.approx_distinct_artists(_stored(spark, root))


def approx_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ins.approx_popularity_quantiles(_stored(spark, root))


def approx_frequent_artists(spark: SparkSession, root: str) -> DataFrame:
    return ins.frequent_artists(_stored(spark, root), 0.001)


def sample_stored_rows(spark: SparkSession, root: str, seed: int = 17) -> DataFrame:
    return ins.sample_rows(_stored(spark, root), 0.01, seed)


# Reference SQL (DuckDB dialect) stating what some of the jobs above return, over
# views named like the tables.  Tests run them next to the jobs.
STORED_ROWS_SQL = "SELECT * FROM stored_artists"
CATEGORY_COLUMN_SQL = "SELECT language_category FROM stored_artists"
ROWS_WITHOUT_LOAD_TIME_SQL = "SELECT * EXCLUDE (ingest_datetime) FROM stored_artists"
KOREAN_ROWS_SQL = "SELECT * FROM stored_artists WHERE language_category = 'korean'"
DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT language_category FROM stored_artists"
KOREAN_OR_POPULAR_ALL_SQL = (
    "SELECT * FROM stored_artists WHERE language_category = 'korean' "
    "UNION ALL SELECT * FROM stored_artists WHERE popularity >= 90"
)
KOREAN_OR_POPULAR_DISTINCT_SQL = (
    "SELECT * FROM stored_artists WHERE language_category = 'korean' "
    "UNION SELECT * FROM stored_artists WHERE popularity >= 90"
)
LOADED_SINCE_APRIL_SQL = (
    "SELECT * FROM stored_artists WHERE ingest_datetime >= TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)
CATEGORY_SUMMARY_SQL = (
    "SELECT language_category, COUNT(*) AS rows, COUNT(DISTINCT ingest_datetime) AS loads, "
    "MAX(ingest_datetime) AS last_load FROM stored_artists GROUP BY language_category"
)
LOAD_AUDIT_SQL = (
    "SELECT language_category, ingest_datetime, COUNT(*) AS rows, "
    "COUNT(DISTINCT artist_link) AS artists, COUNT(*) FILTER (WHERE artist_name IS NULL) AS null_names "
    "FROM stored_artists GROUP BY language_category, ingest_datetime"
)
DUPLICATE_ROWS_SQL = (
    "SELECT * EXCLUDE (ingest_datetime), COUNT(*) AS copies, COUNT(DISTINCT ingest_datetime) AS loads "
    "FROM stored_artists GROUP BY ALL HAVING COUNT(*) >= 2"
)
LATEST_LOAD_ROWS_SQL = (
    "SELECT s.* FROM stored_artists s JOIN (SELECT language_category, MAX(ingest_datetime) AS t "
    "FROM stored_artists GROUP BY language_category) m "
    "ON s.language_category = m.language_category AND s.ingest_datetime = m.t"
)
CURRENT_ARTIST_ROWS_SQL = (
    "SELECT * EXCLUDE (rn) FROM ("
    " SELECT artist_name, popularity, followers, artist_link, genres, top_track, top_track_album,"
    " top_track_popularity, top_track_release_date, top_track_duration_ms, top_track_explicit,"
    " top_track_album_link, top_track_link, language_category, ingest_datetime,"
    " COUNT(DISTINCT ingest_datetime) OVER (PARTITION BY language_category, artist_link) AS loads,"
    " ROW_NUMBER() OVER (PARTITION BY language_category, artist_link ORDER BY ingest_datetime DESC,"
    " artist_name NULLS FIRST, popularity NULLS FIRST, followers NULLS FIRST, artist_link NULLS FIRST,"
    " genres NULLS FIRST, top_track NULLS FIRST, top_track_album NULLS FIRST,"
    " top_track_popularity NULLS FIRST, top_track_release_date NULLS FIRST,"
    " top_track_duration_ms NULLS FIRST, top_track_explicit NULLS FIRST,"
    " top_track_album_link NULLS FIRST, top_track_link NULLS FIRST) AS rn"
    " FROM stored_artists WHERE artist_link IS NOT NULL) WHERE rn = 1"
)


def remove_repeated_loads(spark: SparkSession, root: str) -> DataFrame:
    """Replace the table with its rows less every load that repeats an earlier one."""
    table = copy_of_stored(spark, root, "repeated-loads")
    snapshot = store.table_snapshot(spark, table, table + "__snapshot")
    return store.replace_contents(history.without_repeated_loads(snapshot), table)


def artist_history(spark: SparkSession, root: str) -> DataFrame:
    """Which values each artist had in each category, from when until when."""
    return history.artist_history(_stored(spark, root))


REAL_CATEGORIES = ["chinese", "japanese", "korean"]


def repair_categories(spark: SparkSession, root: str) -> DataFrame:
    """Give mislabelled rows of a copy of the table the category their artist has elsewhere."""
    table = copy_of_stored(spark, root, "categories")
    return store.rewrite(spark, table, lambda rows: lineage.repair_categories(rows, REAL_CATEGORIES))


def compact_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of a copy of the table into few, arranged by category."""
    table = copy_of_stored(spark, root, "compact")
    return store.compact(spark, table, [CATEGORY, LOAD_TIME, "artist_link"])


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Share of each category's artists that play a genre, month by month."""
    return history.genre_trends(_stored(spark, root))
