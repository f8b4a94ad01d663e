"""Jobs over landed object versions: tags, locations, arguments and inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.functions.keys import key_category as category_of
from lander.functions.keys import object_uri as uri_of
from lander.operators import columns as cols
from lander.operators import landing as lops
from lander.schemas import ARTIST_HEADER
from lander.sources import tables

# The load time pinned by default when stamping landed objects.
DEFAULT_STAMP = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def add_literal(spark: SparkSession, root: str, name: str = "source_zone", value: str = "landing") -> DataFrame:
    return cols.add_literal(tables.landing_objects(spark, root), name, value)


def stamp_ingest_time(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_STAMP) -> DataFrame:
    return cols.stamp_ingest_time(tables.landing_objects(spark, root), at)


def key_category(spark: SparkSession, root: str) -> DataFrame:
    return tables.landing_objects(spark, root).select(
        "object_id", "object_key", category_of("object_key").alias("category")
    )


def object_uri(spark: SparkSession, root: str) -> DataFrame:
    return tables.landing_objects(spark, root).select(
        "object_id", uri_of("bucket", "object_key").alias("uri")
    )


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each object's key, size, tag and sequencer as compact JSON (nulls omitted)."""
    obj = F.struct(
        F.col("object_key").alias("key"),
        F.col("size_bytes").alias("size"),
        F.col("etag").alias("eTag"),
        F.col("sequencer").alias("sequencer"),
    )
    return tables.landing_objects(spark, root).select("object_id", F.to_json(obj).alias("object_json"))


def latest_object_version(spark: SparkSession, root: str) -> DataFrame:
    return lops.latest_object_version(tables.landing_objects(spark, root))


def landing_inventory_by_category(spark: SparkSession, root: str) -> DataFrame:
    return lops.landing_inventory_by_category(tables.landing_objects(spark, root))


def header_check(spark: SparkSession, root: str) -> DataFrame:
    return lops.header_check(tables.landing_objects(spark, root), tables.landing_lines(spark, root))


# Reference SQL (DuckDB dialect) for some of the jobs above, over views named like
# the tables.  Tests run them next to the jobs.
TAGGED_OBJECTS_SQL = "SELECT *, 'landing' AS source_zone FROM landing_objects"
STAMPED_OBJECTS_SQL = (
    "SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingest_datetime FROM landing_objects"
)
KEY_CATEGORIES_SQL = (
    "SELECT object_id, object_key, split_part(object_key, '_', 1) AS category FROM landing_objects"
)
OBJECT_URIS_SQL = "SELECT object_id, 's3a://' || bucket || '/' || object_key AS uri FROM landing_objects"
LATEST_VERSIONS_SQL = (
    "SELECT bucket, object_key, arg_max(object_id, (sequencer, object_id)) AS object_id, "
    "arg_max(size_bytes, (sequencer, object_id)) AS size_bytes, "
    "arg_max(last_modified, (sequencer, object_id)) AS last_modified, COUNT(*) AS versions "
    "FROM landing_objects GROUP BY bucket, object_key"
)
INVENTORY_SQL = (
    "SELECT bucket, split_part(object_key, '_', 1) AS category, COUNT(DISTINCT object_key) AS keys, "
    "COUNT(*) AS versions, SUM(size_bytes) AS bytes, COUNT(*) FILTER (WHERE size_bytes = 0) AS empty_versions, "
    "MAX(last_modified) AS last_landed FROM landing_objects GROUP BY 1, 2"
)
HEADER_CHECK_SQL = (
    "WITH firsts AS ("
    " SELECT object_id,"
    " MAX(CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\ufeff', '') END) AS header,"
    " COUNT(*) FILTER (WHERE line_no >= 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_lines"
    " FROM landing_lines GROUP BY object_id)"
    " SELECT o.object_id, o.bucket, o.object_key,"
    " COALESCE(f.header = '" + ARTIST_HEADER + "', false) AS header_ok,"
    " CAST(CASE WHEN f.header IS NULL OR f.header = '' THEN 0 ELSE"
    " length(regexp_replace(f.header, '(^|,)\"([^\"]|\"\")*(\"|$)', '\\1', 'g'))"
    " - length(replace(regexp_replace(f.header, '(^|,)\"([^\"]|\"\")*(\"|$)', '\\1', 'g'), ',', '')) + 1"
    " END AS INTEGER) AS header_fields,"
    " COALESCE(f.data_lines, 0) AS data_lines"
    " FROM landing_objects o LEFT JOIN firsts f ON o.object_id = f.object_id"
)
