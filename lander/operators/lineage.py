"""Which landed file did stored rows come from: sources of loads, and numbers lost on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lander.functions.csvtext import split_fields
from lander.functions.fields import parse_as, parse_number
from lander.functions.keys import key_category
from lander.schemas import CATEGORY, LANDING_COLUMNS, LANDING_SCHEMA, LOAD_TIME, PAYLOAD_COLUMNS, RANK
from lander.session import materialize

LOAD = [CATEGORY, LOAD_TIME]
NUMBERS = [f.name for f in LANDING_SCHEMA.fields if isinstance(f.dataType, T.IntegerType) and f.name != RANK]


def row_digest(columns: list[str] = PAYLOAD_COLUMNS) -> Column:
    """16 bytes that two rows share if they are equal in ``columns``, nulls being equal."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def trace_loads(stored: DataFrame, objects: DataFrame, typed: DataFrame) -> DataFrame:
    """Per past load: the landed file version that shares most rows with it.

    A load is all stored rows with one category and load time; its candidates are versions
    of that category that had landed by then.  Rows count as often as both sides hold them;
    ties go to the version that landed last, then to the greatest id.

    Comparing every load with every version would grow with the square of a chart's history.
    Instead a load first meets the versions that hold its rarest row.  The best of these sets
    a bar, and only rows so rare that a version without them could still reach the bar are
    looked up next.  A load whose file is among the first versions is done by then.
    """
    loads, _ = materialize(
        stored.groupBy(*LOAD, row_digest().alias("row")).agg(F.count(F.lit(1)).alias("n")), "load-rows"
    )
    landed, _ = materialize(
        typed.groupBy("object_id", key_category("object_key").alias(CATEGORY), row_digest().alias("row")).agg(
            F.count(F.lit(1)).alias("c")
        ),
        "version-rows",
    )
    times = objects.select("object_id", "last_modified")
    spread = landed.groupBy(CATEGORY, "row").agg(F.count(F.lit(1)).alias("versions"))
    held, _ = materialize(loads.join(spread, [CATEGORY, "row"]), "rows-that-landed")

    def compared(rows: DataFrame) -> DataFrame:
        """Versions that hold one of ``rows`` and had landed, with all the rows they share."""
        pairs = (
            rows.select(*LOAD, "row").join(landed.select(CATEGORY, "row", "object_id"), [CATEGORY, "row"])
            .select(*LOAD, "object_id").distinct()
            .join(times, "object_id")
            .where(F.col("last_modified") <= F.col(LOAD_TIME))
        )
        shared = pairs.join(landed.drop(CATEGORY), "object_id").join(loads, [*LOAD, "row"])
        return shared.groupBy(*LOAD, "object_id", "last_modified").agg(F.sum(F.least("n", "c")).alias("shared_rows"))

    rarest = held.groupBy(*LOAD).agg(F.min(F.struct("versions", "row")).alias("r")).select(*LOAD, "r.row")
    first, _ = materialize(compared(rarest), "first-sources")
    bars = first.groupBy(*LOAD).agg(F.max("shared_rows").alias("bar"))
    # What a version can share at most if it lacks all rows rarer than a given spread.
    by_spread = (
        held.join(rarest, [*LOAD, "row"], "left_anti").groupBy(*LOAD, "versions").agg(F.sum("n").alias("n"))
    )
    from_here = Window.partitionBy(*LOAD).orderBy("versions").rowsBetween(0, Window.unboundedFollowing)
    reach = (
        by_spread.withColumn("most", F.sum("n").over(from_here))
        .join(bars, LOAD, "left")
        .where(F.col("most") >= F.greatest(F.coalesce("bar", F.lit(1)), F.lit(1)))
    )
    others = held.join(reach.select(*LOAD, "versions"), [*LOAD, "versions"])
    best = F.max_by(F.struct("object_id", "shared_rows"), F.struct("shared_rows", "last_modified", "object_id"))
    found = first.unionByName(compared(others)).groupBy(*LOAD).agg(best.alias("b")).select(*LOAD, "b.*")
    return (
        loads.groupBy(*LOAD).agg(F.sum("n").alias("load_rows"))
        .join(found, LOAD, "left")
        .join(objects.select("object_id", "bucket", "object_key"), "object_id", "left")
        .select(*LOAD, "load_rows", "object_id", "bucket", "object_key", F.coalesce("shared_rows", F.lit(0)).alias("shared_rows"))
    )


def _latest_before(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Per (key, at) of ``asked``: the ``value`` of the last row of ``known`` at or before it.

    Rows are ordered within a day, and days hand their last value on, so that no window
    holds more than a day's rows of a key or one row a day.
    """
    day = F.floor(F.unix_seconds("at") / 86400)
    events = known.select("key", "at", "value", F.lit(0).alias("asks")).unionByName(
        asked.select("key", "at", F.lit(1).alias("asks")), allowMissingColumns=True
    ).withColumn("day", day)
    within = Window.partitionBy("key", "day").orderBy("at", "asks")
    today = events.withColumn("value", F.last("value", ignorenulls=True).over(within))
    last = events.where("asks = 0").groupBy("key", "day").agg(F.max_by("value", "at").alias("last"))
    days = events.select("key", "day").distinct().join(last, ["key", "day"], "left")
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("key", "day", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    return (
        today.where("asks = 1")
        .join(carried, ["key", "day"])
        .select("key", "at", F.coalesce("value", "earlier").alias("value"))
    )


def recover_numbers(stored: DataFrame, records: DataFrame, objects: DataFrame) -> DataFrame:
    """``stored`` with wide number columns, and numbers that were lost at load filled in.

    A load keeps only plain 32-bit numbers.  Each null is looked up in the raw text of the
    latest landed record that gives this very row and had landed by then, and read with
    outer spaces, a zero fraction and up to 64 bits.  Rows without a null aren't joined.
    """
    lossy = " OR ".join(f"{n} IS NULL" for n in NUMBERS)
    key = row_digest([*PAYLOAD_COLUMNS, CATEGORY]).alias("key")
    fields = records.select(
        "object_id", "line_no", key_category("object_key").alias(CATEGORY), split_fields(F.col("text"), LANDING_COLUMNS).alias("f")
    )
    typed = fields.select(
        "object_id",
        "line_no",
        CATEGORY,
        F.struct(*[F.col(f"f.{n}") for n in NUMBERS]).alias("raw"),
        *[parse_as(F.col(f"f.{f.name}"), f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields if f.name != RANK],
    )
    known = (
        typed.where(lossy).select(key, "object_id", "line_no", "raw")
        .join(objects.select("object_id", F.col("last_modified").alias("at")), "object_id")
        .groupBy("key", "at")
        .agg(F.max_by("raw", F.struct("object_id", "line_no")).alias("value"))
    )
    lacking = stored.where(lossy).withColumn("key", key)
    asked = lacking.select("key", F.col(LOAD_TIME).alias("at")).distinct()
    found = _latest_before(known, asked).withColumnRenamed("at", LOAD_TIME)
    filled = lacking.join(found, ["key", LOAD_TIME], "left")

    def widened(rows: DataFrame, raw) -> DataFrame:
        return rows.select(*[raw(c).alias(c) if c in NUMBERS else F.col(c) for c in stored.columns])

    whole = widened(stored.where(f"NOT ({lossy})"), lambda c: F.col(c).cast("long"))
    return whole.unionByName(widened(filled, lambda c: F.coalesce(F.col(c).cast("long"), parse_number(F.col(f"value.{c}")))))


def repair_categories(stored: DataFrame, real: list[str]) -> DataFrame:
    """``stored`` with each odd category replaced by the real one its artist has most often.

    Only rows with an odd category and a profile link are joined, with one row per artist.
    Ties go to the least category; an artist without a real one keeps the odd one.
    """
    counts = stored.where(F.col(CATEGORY).isin(real) & F.col("artist_link").isNotNull())
    usual = (
        counts.groupBy("artist_link", CATEGORY).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("artist_link")
        .agg(F.min(F.struct((-F.col("n")).alias("rank"), F.col(CATEGORY).alias("usual")))["usual"].alias("usual"))
    )
    odd = ~F.coalesce(F.col(CATEGORY).isin(real), F.lit(False)) & F.col("artist_link").isNotNull()
    mended = stored.where(odd).join(usual, "artist_link", "left")
    return stored.where(~odd).unionByName(
        mended.select(*[F.coalesce("usual", CATEGORY).alias(c) if c == CATEGORY else F.col(c) for c in stored.columns])
    )
