"""Jobs that read the landing zone and the stored table.

Each job takes the session and the folder holding the project's Parquet tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.operators import columns as cols
from lander.operators import landing as lops
from lander.schemas import LANDING_COLUMNS, RANK
from lander.sources import tables
from lander.sources.landing import artist_file_ids, landing_records, lines_of, typed_rows
from lander.sources.notifications import notification_records


def csv_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed object as headered CSV bound by position to the landing schema."""
    typed = typed_rows(landing_records(tables.landing_lines(spark, root)))
    return typed.select("object_id", "line_no", *LANDING_COLUMNS)


def rename_index(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed rows with the rank column renamed ``row_id`` in place."""
    return cols.rename_index(csv_scan_typed(spark, root), RANK, "row_id")


def csv_scan_untyped(spark: SparkSession, root: str) -> DataFrame:
    """Artist files with columns named from their header, every value as text."""
    lines = tables.landing_lines(spark, root)
    artist = lines_of(lines, artist_file_ids(lines))
    return lops.untyped_rows(landing_records(artist))


def csv_scan_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The type each header column of the artist files would infer from all values."""
    lines = tables.landing_lines(spark, root)
    artist = lines_of(lines, artist_file_ids(lines))
    return lops.inferred_types(landing_records(artist))


def sanitize_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned header names of every landed object."""
    return lops.sanitize_header_names(tables.landing_lines(spark, root))


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored artist table as it is."""
    return tables.stored_artists(spark, root)


def notification_scan(spark: SparkSession, root: str) -> DataFrame:
    """Delivered messages flattened to one row per record."""
    recs = notification_records(tables.notification_messages(spark, root))
    return recs.select(
        "message_id",
        "record_index",
        "bucket",
        "object_key",
        "object_size",
        "sequencer",
        "event_name",
        "event_time",
    )


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of landed lines, blank and header lines included."""
    return tables.landing_lines(spark, root).agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB dialect), over views named like the tables.
LINE_COUNT_SQL = "SELECT COUNT(*) AS n FROM landing_lines"

# Every record of every message whose body is valid JSON with a Records array.
NOTIFICATION_RECORDS_CTE = (
    "WITH docs AS ("
    " SELECT message_id, received_at, json_extract(body, '$.Records') AS recs"
    " FROM notification_messages"
    " WHERE json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY'"
    "), idx AS ("
    " SELECT message_id, received_at, recs, UNNEST(range(CAST(json_array_length(recs) AS BIGINT))) AS i"
    " FROM docs"
    "), recs AS ("
    " SELECT message_id, received_at, CAST(i AS INTEGER) AS record_index,"
    " json_extract(recs, '$[' || i || ']') AS r FROM idx"
    ") "
)
NOTIFICATION_RECORDS_SQL = NOTIFICATION_RECORDS_CTE + (
    "SELECT message_id, record_index,"
    " json_extract_string(r, '$.s3.bucket.name') AS bucket,"
    " json_extract_string(r, '$.s3.object.key') AS object_key,"
    " TRY_CAST(json_extract(r, '$.s3.object.size') AS BIGINT) AS object_size,"
    " json_extract_string(r, '$.s3.object.sequencer') AS sequencer,"
    " json_extract_string(r, '$.eventName') AS event_name,"
    " TRY_CAST(json_extract_string(r, '$.eventTime') AS TIMESTAMPTZ) AS event_time"
    " FROM recs"
)
