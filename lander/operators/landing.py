"""Operators over landed objects and their records: inventory, checks, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lander.functions.csvtext import field_count, split_fields, strip_cr
from lander.functions.keys import key_category
from lander.operators.columns import clean_name_col
from lander.schemas import (
    ARTIST_HEADER,
    CATEGORY,
    LANDING_COLUMNS,
    PAYLOAD_COLUMNS,
    RANK,
    ROW_IDENTITY,
)
from lander.sources.landing import headers

HEADER_NAMES = [RANK] + PAYLOAD_COLUMNS


def latest_object_version(objects: DataFrame) -> DataFrame:
    """Per (bucket, key): the version with the greatest sequencer (text order), ties to
    the greatest object_id, and the number of versions."""
    best = F.max_by(
        F.struct("object_id", "size_bytes", "last_modified"), F.struct("sequencer", "object_id")
    )
    return objects.groupBy("bucket", "object_key").agg(
        best.alias("v"), F.count(F.lit(1)).alias("versions")
    ).select(
        "bucket",
        "object_key",
        F.col("v.object_id").alias("object_id"),
        F.col("v.size_bytes").alias("size_bytes"),
        F.col("v.last_modified").alias("last_modified"),
        "versions",
    )


def landing_inventory_by_category(objects: DataFrame) -> DataFrame:
    """Per bucket and key category: keys, versions, bytes, empty versions, last arrival."""
    return objects.groupBy("bucket", key_category("object_key").alias("category")).agg(
        F.count_distinct("object_key").alias("keys"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_versions"),
        F.max("last_modified").alias("last_landed"),
    )


def header_check(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed object: header matches the artist header, header fields, data lines.

    Headers are read with a filter on the line number, and data lines are counted by a hash
    aggregate over numbers, so no text is sorted.
    """
    counts = lines.groupBy("object_id").agg(
        F.count_if((F.col("line_no") >= 1) & (strip_cr(F.col("line")) != "")).alias("data_lines")
    )
    header = F.col("header")
    checked = (
        objects.select("object_id", "bucket", "object_key")
        .join(headers(lines).select("object_id", "header"), "object_id", "left")
        .join(counts, "object_id", "left")
    )
    return checked.select(
        "object_id",
        "bucket",
        "object_key",
        F.coalesce(header == F.lit(ARTIST_HEADER), F.lit(False)).alias("header_ok"),
        F.when(header.isNull() | (header == ""), F.lit(0))
        .otherwise(field_count(header))
        .cast("int")
        .alias("header_fields"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
    )


def sanitize_header_names(lines: DataFrame) -> DataFrame:
    """Per object and header field (split on every comma): raw and cleaned name."""
    head = headers(lines)
    return head.select(
        "object_id", F.posexplode(F.split("header", ",", -1)).alias("pos", "raw_name")
    ).select(
        "object_id",
        F.col("pos").cast("int").alias("column_position"),
        "raw_name",
        clean_name_col(F.col("raw_name")).alias("clean_name"),
    )


def untyped_rows(records: DataFrame) -> DataFrame:
    """Records bound by position to the artist header's names, every value as text."""
    fields = split_fields(F.col("text"), HEADER_NAMES).alias("f")
    return records.select("object_id", "line_no", fields).select(
        "object_id", "line_no", *[F.col(f"f.{n}").alias(n) for n in HEADER_NAMES]
    )


# Type rules for inference, tried in this order; string always fits.
_INT_RE = r"^[+-]?[0-9]+$"
_DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _fits(value, type_name: str):
    if type_name in ("int", "bigint"):
        return F.when(value.rlike(_INT_RE), value.try_cast(type_name).isNotNull()).otherwise(F.lit(False))
    if type_name == "double":
        return value.rlike(_DOUBLE_RE)
    if type_name == "boolean":
        return F.lower(value).isin("true", "false")
    raise ValueError(type_name)


INFERENCE_ORDER = ["int", "bigint", "double", "boolean"]


def inferred_types(records: DataFrame) -> DataFrame:
    """Per header position: the first of int, bigint, double, boolean, string that
    every non-empty value of that column fits.  One aggregate pass with ``every``."""
    fields = split_fields(F.col("text"), HEADER_NAMES).alias("f")
    values = records.select(fields)
    aggs = []
    for name in HEADER_NAMES:
        v = F.col(f"f.{name}")
        aggs.append(F.count(v).alias(f"{name}__n"))
        for t in INFERENCE_ORDER:
            aggs.append(F.every(F.coalesce(_fits(v, t) | v.isNull(), F.lit(False))).alias(f"{name}__{t}"))
    summary = values.agg(*aggs)
    rows = []
    for pos, name in enumerate(HEADER_NAMES):
        chosen = F.lit("string")
        for t in reversed(INFERENCE_ORDER):
            chosen = F.when(F.col(f"{name}__{t}") & (F.col(f"{name}__n") > 0), F.lit(t)).otherwise(chosen)
        rows.append(F.struct(F.lit(pos).alias("column_position"), F.lit(name).alias("column_name"), chosen.alias("inferred_type")))
    return summary.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def validation_problems(checked: DataFrame) -> DataFrame:
    """Records with a wrong field count or a field that fails its landing type."""
    expected = len(LANDING_COLUMNS)
    return checked.where(
        (F.size("bad_columns") > 0) | (F.col("field_count") != expected)
    ).select(
        "object_id",
        "line_no",
        F.col("field_count").cast("int").alias("field_count"),
        "bad_columns",
        (F.col("field_count") < expected).alias("short"),
        (F.col("field_count") > expected).alias("extra"),
    )


def row_counts_by_identity(rows: DataFrame) -> DataFrame:
    """Rows collapsed to (identity columns, n): duplicates combine map-side first."""
    return rows.groupBy(*ROW_IDENTITY).agg(F.count(F.lit(1)).alias("n"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def held_share(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per category: fraction of landed rows that some stored row equals (nulls equal).

    Landed rows are pre-aggregated by value, so re-uploads of the same rows join
    once; the stored side is reduced to distinct values before the join.
    """
    counted = row_counts_by_identity(landed)
    kept = stored.select(*ROW_IDENTITY).distinct().withColumn("held", F.lit(True))
    marked = counted.join(kept, _null_safe_on(counted, kept, ROW_IDENTITY), "left")
    held = F.coalesce(F.sum(F.when(F.col("held"), F.col("n"))), F.lit(0))
    return marked.groupBy(counted[CATEGORY].alias("category")).agg(
        (held / F.sum("n")).cast("double").alias("held_share")
    )


def changed_artists(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per artist link of the batch: new, unchanged ('same') or changed vs the stored rows."""
    keyed = batch.where(F.col("artist_link").isNotNull())
    stored_rows = stored.groupBy("artist_link").agg(F.count(F.lit(1)).alias("stored_rows"))
    batch_rows = keyed.groupBy("artist_link").agg(F.count(F.lit(1)).alias("batch_rows"))
    b = keyed.select(*PAYLOAD_COLUMNS).distinct().alias("b")
    s = stored.select(*PAYLOAD_COLUMNS).distinct().alias("s")
    same = b.join(s, _null_safe_on(b, s, PAYLOAD_COLUMNS), "left_semi").select("artist_link").distinct()
    same = same.withColumn("same", F.lit(True))
    out = batch_rows.join(stored_rows, "artist_link", "left").join(same, "artist_link", "left")
    status = (
        F.when(F.col("same"), F.lit("same"))
        .when(F.col("stored_rows").isNotNull(), F.lit("changed"))
        .otherwise(F.lit("new"))
    )
    return out.select(
        "artist_link",
        status.alias("status"),
        F.col("batch_rows").cast("long"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
    )


def landed_vs_stored(typed: DataFrame, latest_ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Per category: typed rows over all versions, over latest versions only, stored rows."""
    cat = key_category(F.col("object_key")).alias("category")
    per_object = typed.groupBy("object_id", cat).agg(F.count(F.lit(1)).alias("n"))
    landed = (
        per_object.join(latest_ids.select("object_id", F.lit(True).alias("latest")), "object_id", "left")
        .groupBy("category")
        .agg(F.sum("n").alias("landed_rows"), F.sum(F.when(F.col("latest"), F.col("n"))).alias("latest_rows"))
    )
    kept = stored.groupBy(F.col(CATEGORY).alias("category")).agg(F.count(F.lit(1)).alias("stored_rows"))
    out = landed.join(kept, "category", "full")
    return out.select(
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("landed_rows", "latest_rows", "stored_rows")],
    )
