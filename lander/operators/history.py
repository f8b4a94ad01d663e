"""What changed over time: artists across loads, charts across uploads, repeated loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lander.schemas import CATEGORY, LOAD_TIME, PAYLOAD_COLUMNS, RANK

LOAD = [CATEGORY, LOAD_TIME]


def _row_digest(seed: int):
    """A 64-bit hash of a row's payload that tells nulls in different columns apart."""
    parts = [p for c in PAYLOAD_COLUMNS for p in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")


def without_repeated_loads(stored: DataFrame) -> DataFrame:
    """``stored`` without loads that hold the same rows as an earlier one of their category.

    A load is the rows that share category and load time.  Loads are compared by their row
    count and two sums of row hashes, which don't depend on row order and add up before
    the shuffle; rows that a file itself repeats count as often as they occur.
    """
    prints = stored.groupBy(*LOAD).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_row_digest(1)).alias("one"), F.sum(_row_digest(2)).alias("two")
    )
    kept = prints.groupBy(CATEGORY, "n", "one", "two").agg(F.min(LOAD_TIME).alias(LOAD_TIME)).select(*LOAD)
    same = [stored[c].eqNullSafe(kept[c]) for c in LOAD]
    return stored.join(kept, same, "left_semi")


def artist_history(stored: DataFrame) -> DataFrame:
    """One row per artist, category and spell of equal values: ``valid_from``, ``valid_to``, ``loads``.

    An artist is a profile link within a category.  If one load holds several versions of
    an artist, the least counts; loads without the artist don't end a spell.
    """
    artist = [CATEGORY, "artist_link"]
    values = F.struct(*PAYLOAD_COLUMNS)
    sightings = stored.where(F.col("artist_link").isNotNull()).groupBy(*artist, LOAD_TIME).agg(F.min(values).alias("v"))
    by_time = Window.partitionBy(*artist).orderBy(LOAD_TIME)
    starts = F.when(F.col("v").eqNullSafe(F.lag("v").over(by_time)), 0).otherwise(1)
    spells = (
        sightings.withColumn("starts", starts)
        .withColumn("spell", F.sum("starts").over(by_time))
        .groupBy(*artist, "spell")
        .agg(F.min(LOAD_TIME).alias("valid_from"), F.count(F.lit(1)).alias("loads"), F.min("v").alias("v"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(*artist).orderBy("spell"))
    return spells.withColumn("valid_to", following).select("v.*", CATEGORY, "valid_from", "valid_to", "loads")


def chart_changes(typed: DataFrame, objects: DataFrame) -> DataFrame:
    """Per re-uploaded chart and artist: rank before and now, and what became of it.

    A version's chart ranks each artist link by its least rank.  Versions without a chart
    are passed over.  Each chart row is sent once to its own version and once to the next
    one, where the two meet in one aggregate.
    """
    chart = (
        typed.where(F.col("artist_link").isNotNull() & F.col(RANK).isNotNull())
        .groupBy("object_id", "artist_link")
        .agg(F.min(RANK).alias("at"))
    )
    uploads = Window.partitionBy("bucket", "object_key").orderBy("sequencer", "object_id")
    versions = (
        objects.select("object_id", "bucket", "object_key", "sequencer")
        .distinct()
        .join(chart.select("object_id").distinct(), "object_id")
        .select(
            "object_id",
            F.lag("object_id").over(uploads).isNotNull().alias("follows"),
            F.lead("object_id").over(uploads).alias("next"),
        )
    )
    none = F.lit(None).cast("int")
    here = F.when(F.col("follows"), F.struct("object_id", F.col("at").alias("rank"), none.alias("previous_rank")))
    there = F.when(
        F.col("next").isNotNull(),
        F.struct(F.col("next").alias("object_id"), none.alias("rank"), F.col("at").alias("previous_rank")),
    )
    both = (
        chart.join(versions, "object_id")
        .select("artist_link", F.explode(F.array_compact(F.array(here, there))).alias("r"))
        .groupBy("r.object_id", "artist_link")
        .agg(F.max("r.previous_rank").alias("previous_rank"), F.max("r.rank").alias("rank"))
    )
    before, now = F.col("previous_rank"), F.col("rank")
    change = (
        F.when(before.isNull(), "entered")
        .when(now.isNull(), "left")
        .when(now < before, "up")
        .when(now > before, "down")
        .otherwise("same")
    )
    return both.select("object_id", "artist_link", "previous_rank", "rank", change.alias("change"))


_GENRE = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_GENRE_LIST = rf"(?s)^\[ *(?:{_GENRE} *(?:, *{_GENRE} *)*+)?\]$"


def genre_list(text: Column) -> Column:
    """The items of ``['k-pop', "k-rap"]`` as an array; empty for null or other text."""
    items = F.regexp_extract_all(text, F.lit(f"(?s){_GENRE}"), F.lit(0))
    plain = F.transform(items, lambda i: F.regexp_replace(F.substring(i, F.lit(2), F.length(i) - 2), r"(?s)\\(.)", "$1"))
    return F.when(text.rlike(_GENRE_LIST), plain).otherwise(F.array().cast("array<string>"))


def genre_trends(stored: DataFrame) -> DataFrame:
    """Per category, month and genre: the artists playing it, their share, and the share before.

    Months are UTC months of the load time.  A genre is reported in each month that has it and
    in the category's next month with rows, where its count may be 0.  Artists are distinct
    profile links; repeated rows fall together before anything else is counted.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(LOAD_TIME) / 86400).cast("int")), "month")
    rows = stored.where(F.col("artist_link").isNotNull()).select(
        CATEGORY, month.alias("month"), "artist_link", "genres"
    ).distinct()
    by_month = Window.partitionBy(CATEGORY).orderBy("month")
    months = (
        rows.groupBy(CATEGORY, "month").agg(F.count_distinct("artist_link").alias("all_artists"))
        .withColumn("next_month", F.lead("month").over(by_month))
        .withColumn("has_previous", F.lag("month").over(by_month).isNotNull())
    )
    played = (
        rows.select(CATEGORY, "month", "artist_link", F.explode(genre_list(F.col("genres"))).alias("genre")).distinct()
        .groupBy(CATEGORY, "month", "genre").agg(F.count(F.lit(1)).alias("artists"))
        .join(months, [CATEGORY, "month"])
        .withColumn("share", F.col("artists") / F.col("all_artists"))
    )
    # Each count goes to its own month and, as what was before, to the next one.
    here = played.select(CATEGORY, "month", "genre", "artists", "share", F.lit(None).cast("double").alias("before"))
    later = played.where(F.col("next_month").isNotNull()).select(
        CATEGORY, F.col("next_month").alias("month"), "genre", F.lit(0).alias("artists"), F.lit(0.0).alias("share"), F.col("share").alias("before")
    )
    both = here.unionByName(later).groupBy(CATEGORY, "month", "genre").agg(
        F.max("artists").alias("artists"), F.max("share").alias("share"), F.max("before").alias("before")
    )
    previous = F.when(F.col("has_previous"), F.coalesce("before", F.lit(0.0)))
    return both.join(months.select(CATEGORY, "month", "has_previous"), [CATEGORY, "month"]).select(
        CATEGORY, "month", "genre", "artists", "share", previous.alias("previous_share")
    )
