"""Load jobs: turn landed objects into batches and add them to the artist table.

A batch is an object's typed rows without the rank column, tagged with the
category taken from the object's key and a load time shared by the whole load.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lander.functions.keys import key_category
from lander.operators.columns import load_time
from lander.operators.notices import orphan_notifications, resolve_records, unnotified_objects
from lander.plans.store import append_or_create, read_table
from lander.schemas import ARTIST_COLUMNS, CATEGORY, LANDING_COLUMNS, LOAD_TIME, PAYLOAD_COLUMNS, ROW_IDENTITY
from lander.session import materialize
from lander.sources.landing import (
    ID_COLUMNS,
    header_layouts,
    landing_records,
    lines_of,
    record_checks,
    rows_by_header,
    typed_rows,
)
from lander.sources.notifications import notification_records


class ObjectNotFound(LookupError):
    """No landed version of the requested key exists."""


def latest_version_id(objects: DataFrame, bucket: str, key: str) -> int:
    """object_id of the version of ``bucket/key`` with the greatest sequencer.

    One small row comes back to the driver so that the line scan can filter on the
    id and skip row groups of every other object.
    """
    row = (
        objects.where((F.col("bucket") == bucket) & (F.col("object_key") == key))
        .agg(F.max_by("object_id", F.struct("sequencer", "object_id")).alias("object_id"))
        .first()
    )
    if row is None or row["object_id"] is None:
        raise ObjectNotFound(f"{bucket}/{key}")
    return int(row["object_id"])


def object_lines(lines: DataFrame, object_ids: list[int]) -> DataFrame:
    return lines.where(F.col("object_id").isin(object_ids))


def as_batch(typed: DataFrame, category, at: dt.datetime | None = None, offset_us=None) -> DataFrame:
    """Typed rows to table rows: payload columns, category, load time.

    ``offset_us``, a column of microseconds, gives rows of different loads in one
    job their own load times after ``at``.
    """
    cat = category if not isinstance(category, str) else F.lit(category)
    start = F.lit(load_time(at)).cast("timestamp")
    when = start if offset_us is None else F.timestamp_micros(F.unix_micros(start) + offset_us)
    return typed.select(*PAYLOAD_COLUMNS, cat.alias(CATEGORY), when.alias(LOAD_TIME))


def with_ordinal(df: DataFrame, order: list[str], name: str = "ordinal") -> DataFrame:
    """Adds ``name``: 0 .. n-1, one per row, without a window over the whole table.

    Rows are numbered within each partition, then shifted by the row counts of the
    partitions before them (a table of one row per partition).  The partition numbers are
    written first, as a second run could deal the rows differently.
    """
    parts, _ = materialize(df.withColumn("_part", F.spark_partition_id()), "numbered")
    within = parts.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    )
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return within.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_rn")).alias(name)
    )


def load_batch(lines: DataFrame, objects: DataFrame, bucket: str, key: str, at: dt.datetime | None = None) -> DataFrame:
    """The batch for the newest version of ``bucket/key``."""
    oid = latest_version_id(objects, bucket, key)
    typed = typed_rows(landing_records(object_lines(lines, [oid])))
    return as_batch(typed, key.split("_")[0], at)


def ingest_object_load(
    lines: DataFrame,
    objects: DataFrame,
    bucket: str,
    key: str,
    table_path: str,
    snapshot_path: str,
    at: dt.datetime | None = None,
) -> DataFrame:
    """The load job: newest version of the key, snapshot, then create or append.

    A missing object raises before anything is written; a batch whose columns differ
    from the table's raises before any write.
    """
    batch = load_batch(lines, objects, bucket, key, at)
    return append_or_create(batch, table_path, snapshot_path=snapshot_path)


@dataclass
class NotifiedLoad:
    table: DataFrame
    unresolved: DataFrame


def ingest_notified(
    messages: DataFrame,
    lines: DataFrame,
    objects: DataFrame,
    table_path: str,
    at: dt.datetime | None = None,
) -> NotifiedLoad:
    """Load every landed version that delivered records name, in one job.

    Each resolving (message, record) loads its object once more, so redeliveries load
    again, each with its own load time.  Lines are read only for named objects, and only once,
    as they may lie in many small files; records are assembled once per object, and the join
    back to the records restores one copy of the rows per record.
    """
    records = notification_records(messages)
    named = resolve_records(records, objects).select(
        "message_id", "record_index", "object_id", key_category("object_key").alias(CATEGORY)
    )
    resolved = with_ordinal(named, ["message_id", "record_index"], "load_no")
    named_lines, _ = materialize(lines_of(lines, resolved), "named-lines")
    typed = typed_rows(landing_records(named_lines))
    rows = typed.join(resolved, "object_id")
    batch = as_batch(rows, F.col(CATEGORY), at, offset_us=F.col("load_no"))
    table = append_or_create(batch, table_path)
    return NotifiedLoad(table=table, unresolved=orphan_notifications(records, objects))


def load_all_landed(lines: DataFrame, table_path: str, at: dt.datetime | None = None) -> DataFrame:
    """Backfill: every landed version's typed rows, one load time for the run, appended."""
    typed = typed_rows(landing_records(lines))
    batch = as_batch(typed, key_category(F.col("object_key")), at)
    return append_or_create(batch, table_path)


@dataclass
class HeaderLoad:
    table: DataFrame
    other_files: DataFrame


def load_by_header(lines: DataFrame, objects: DataFrame, table_path: str, at: dt.datetime | None = None) -> HeaderLoad:
    """Backfill of every artist file by the column names in its header.

    Files may lack the rank column, order their columns otherwise or hold further ones.
    ``other_files`` reports the landed objects that are no artist files.
    """
    layouts, _ = materialize(header_layouts(lines), "header-layouts")
    rows = rows_by_header(landing_records(lines_of(lines, layouts)), layouts)
    table = append_or_create(as_batch(rows, key_category("object_key"), at), table_path)
    others = objects.select(*ID_COLUMNS).join(layouts, "object_id", "left_anti")
    return HeaderLoad(table=table, other_files=others)


class FailedLoads(RuntimeError):
    """Some of the loads that ran together failed; ``errors`` has them by bucket."""

    def __init__(self, errors: dict[str, Exception]):
        super().__init__(f"loads failed for {', '.join(sorted(errors))}; all others are in the table")
        self.errors = errors


def load_buckets_together(lines: DataFrame, objects: DataFrame, table_path: str, at_once: int = 8) -> DataFrame:
    """One load job per landing bucket, ``at_once`` at the same time, into one table.

    Each job adds all versions of its bucket with its own load time.  A job that fails adds
    nothing and leaves the others alone; the failures are raised once all jobs have ended.
    Only the buckets' names come to the driver.
    """
    spark = lines.sparkSession
    buckets = [r["bucket"] for r in objects.select("bucket").distinct().collect()]

    def load(bucket: str) -> Exception | None:
        try:
            load_all_landed(lines.where(F.col("bucket") == bucket), table_path)
        except Exception as error:
            return error
        return None

    with ThreadPoolExecutor(at_once) as pool:
        failed = {b: e for b, e in zip(buckets, pool.map(inheritable_thread_target(spark)(load), buckets)) if e is not None}
    if failed:
        raise FailedLoads(failed)
    return read_table(spark, table_path)


def replay_counts(typed: DataFrame, objects: DataFrame) -> DataFrame:
    """Per distinct row and landed object: its count there (``c``) and the object's ``step``."""
    # Steps in landing order: range-partitioned by landing time, then numbered, so
    # step numbers follow landing order without a window over all objects.
    by_landing = objects.select("object_id", "last_modified").repartitionByRange(
        objects.sparkSession.sparkContext.defaultParallelism, "last_modified", "object_id"
    )
    ordered = with_ordinal(by_landing, ["last_modified", "object_id"], "step")
    return (
        typed.select("object_id", *PAYLOAD_COLUMNS, key_category(F.col("object_key")).alias(CATEGORY))
        .groupBy("object_id", *ROW_IDENTITY)
        .agg(F.count(F.lit(1)).alias("c"))
        .join(ordered, "object_id")
    )


def replay_adds(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Per distinct row and step that adds copies of it: how many (``add``), when objects
    load one by one in landing order, each adding only rows the table does not hold yet.

    Loading object ``k`` adds each row ``max(0, c_k - max(s, c_1..c_{k-1}))`` times,
    where ``c_j`` counts the row in object ``j`` and ``s`` in the stored table, so a
    row ends up ``max(s, max_k c_k)`` times.  Only the first object with a given count of a
    row can add copies, so rows are reduced to those before the window per row value: it
    sees one entry per distinct count, however many objects hold a common row.
    """
    first = counts.groupBy(*ROW_IDENTITY, "c").agg(F.min("step").alias("step"))
    held = stored.groupBy(*ROW_IDENTITY).agg(F.count(F.lit(1)).alias("s"))
    with_held = first.join(held, [first[c].eqNullSafe(held[c]) for c in ROW_IDENTITY], "left").select(
        *[first[c] for c in ROW_IDENTITY], "step", "c", F.coalesce(held["s"], F.lit(0)).alias("s")
    )
    order = Window.partitionBy(*ROW_IDENTITY).orderBy("step")
    earlier = F.max("c").over(order.rowsBetween(Window.unboundedPreceding, -1))
    high = F.greatest(F.col("s"), F.coalesce(earlier, F.lit(0)))
    return with_held.withColumn("add", F.col("c") - high).where(F.col("add") > 0)


def replay_safe_rows(typed: DataFrame, objects: DataFrame, stored: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Rows an idempotent replay adds; step ``k`` stamps the run start plus ``k`` µs."""
    start = load_time(at)
    adds = replay_adds(replay_counts(typed, objects), stored)
    step_time = F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)) + F.col("step"))
    expanded = adds.select(
        *PAYLOAD_COLUMNS, CATEGORY, step_time.alias(LOAD_TIME), F.explode(F.sequence(F.lit(1), F.col("add"))).alias("copy")
    )
    return expanded.select(*ARTIST_COLUMNS)


def replay_report(typed: DataFrame, objects: DataFrame, stored: DataFrame) -> DataFrame:
    """Per landed object with typed rows: its replay step, rows, rows added, rows skipped."""
    counts, _ = materialize(replay_counts(typed, objects), "replay-counts")
    added = replay_adds(counts, stored).groupBy("step").agg(F.sum("add").alias("added"))
    batches = counts.groupBy("object_id", "step").agg(F.sum("c").alias("batch_rows")).join(added, "step", "left")
    return batches.withColumn("added_rows", F.coalesce("added", F.lit(0))).select(
        "object_id",
        "step",
        F.col("batch_rows").cast("long"),
        F.col("added_rows").cast("long"),
        (F.col("batch_rows") - F.col("added_rows")).cast("long").alias("skipped_rows"),
    )


def replay_safe_ingest(
    lines: DataFrame, objects: DataFrame, table_path: str, at: dt.datetime | None = None
) -> DataFrame:
    """Add to the table only rows it does not hold yet, object by object in landing order.

    Rerunning over the same objects adds nothing.
    """
    spark = lines.sparkSession
    stored = read_table(spark, table_path)
    typed = typed_rows(landing_records(lines))
    if stored is None:
        stored = spark.createDataFrame([], typed.select(*PAYLOAD_COLUMNS).schema.add(CATEGORY, "string"))
    adds, _ = materialize(replay_safe_rows(typed, objects, stored, at), "replay-adds")
    return append_or_create(adds, table_path)


def load_missed_objects(
    lines: DataFrame, objects: DataFrame, messages: DataFrame, table_path: str, at: dt.datetime | None = None
) -> DataFrame:
    """Add to the table the rows of landed versions that no message names.

    Only rows the table lacks are added, so a second run adds nothing.
    """
    missed = unnotified_objects(objects, notification_records(messages))
    return replay_safe_ingest(lines_of(lines, missed), missed, table_path, at)


@dataclass
class QuarantineLoad:
    table: DataFrame
    quarantine: DataFrame


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records that pass validation, and quarantine rows for those that fail."""
    checked = record_checks(records)
    expected = len(LANDING_COLUMNS)
    ok = (F.size("bad_columns") == 0) & (F.col("field_count") == expected)
    good = checked.where(ok).select("object_id", "bucket", "object_key", "line_no", "text")
    bad = checked.where(~ok).select(
        "object_id",
        "line_no",
        F.col("raw").alias("line"),
        F.when(F.col("field_count") != expected, F.lit("field_count")).otherwise(F.lit("type")).alias("reason"),
    )
    return good, bad


def quarantine_load(
    lines: DataFrame, table_path: str, quarantine_path: str, at: dt.datetime | None = None
) -> QuarantineLoad:
    """Load all landed objects; failing records go to a quarantine table instead.

    Records are assembled once and written to the work folder, then split; every
    record lands in exactly one of the two tables.
    """
    records, _ = materialize(landing_records(lines), "quarantine-records")
    good, bad = split_valid(records)
    table = append_or_create(as_batch(typed_rows(good), key_category(F.col("object_key")), at), table_path)
    quarantine = append_or_create(bad, quarantine_path)
    return QuarantineLoad(table=table, quarantine=quarantine)


__all__ = [
    "ObjectNotFound",
    "latest_version_id",
    "load_batch",
    "ingest_object_load",
    "ingest_notified",
    "load_all_landed",
    "load_by_header",
    "load_buckets_together",
    "load_missed_objects",
    "replay_safe_ingest",
    "quarantine_load",
    "split_valid",
    "with_ordinal",
    "replay_report",
    "load_object_file",
]


def load_object_file(
    spark,
    uri: str,
    key: str,
    table_path: str,
    snapshot_path: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """The load job for an object kept as a file: read it, tag it, add it to the table.

    ``uri`` is where the object is read (``s3a://bucket/key`` or any Hadoop path) and
    ``key`` the object key the category comes from.  Reading uses the fixed landing
    schema with RFC 4180 quoting; the rank column is dropped.
    """
    from lander.sources.files import csv_scan_typed

    typed = csv_scan_typed(spark, uri)
    batch = as_batch(typed, key.split("_")[0], at)
    return append_or_create(batch, table_path, snapshot_path=snapshot_path)
