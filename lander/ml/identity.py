"""Resolve which stored and landed rows denote the same artist.

The same artist shows up renamed (another spelling, extra spaces, decomposed
Unicode, other case) or re-linked (a new profile link under the same name).  Rows
are linked through two kinds of evidence:

* the same artist id, taken from the profile link;
* the same normalised name together with the same top track or album link.  A name
  alone is no evidence, as unrelated artists share generic names.

Artists are the connected components of that graph.  Names are normalised with a vectorised
pandas UDF (Unicode NFKC and case folding), the only step Spark has no built-in
for.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lander.functions.keys import key_category
from lander.ml.components import components
from lander.schemas import CATEGORY
from lander.session import materialize


def name_normaliser():
    """A pandas UDF: NFKC, case-folded, inner whitespace collapsed, outer removed.

    Built inside a function so it ships to Python workers by value.
    """

    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())

    @F.pandas_udf("string")
    def normalise_name(names: pd.Series) -> pd.Series:
        return names.map(one)

    return normalise_name


def link_id(link: Column) -> Column:
    """The artist id at the end of a profile link; the trimmed link if it has none."""
    ident = F.regexp_extract(link, r"/artist/([^/?#\s]+)", 1)
    return F.when(ident != "", ident).otherwise(F.nullif(F.trim(link), F.lit("")))


def category_key(cat: Column) -> Column:
    """Category without folders, outer spaces or case."""
    return F.lower(F.trim(F.regexp_extract(cat, r"([^/]*)$", 1)))


def observations(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct (name, link, category, track link, album link) with stored and landed row counts.

    ``landed`` is typed landed rows (with object_key); duplicates combine map-side.
    """
    seen = ["artist_name", "artist_link", "top_track_link", "top_track_album_link"]
    s = stored.select(*seen, CATEGORY, F.lit(1).alias("s"), F.lit(0).alias("l"))
    l_ = landed.select(*seen, key_category(F.col("object_key")).alias(CATEGORY), F.lit(0).alias("s"), F.lit(1).alias("l"))
    return s.unionByName(l_).groupBy(*seen, CATEGORY).agg(F.sum("s").alias("stored_rows"), F.sum("l").alias("landed_rows"))


def _named(kind: str, *parts: str) -> Column:
    """A node of the evidence graph; null when any part is missing."""
    return F.concat(F.lit(kind), *[x for p in parts for x in (F.lit("|"), F.nullif(F.trim(p), F.lit("")))])


def resolve_artists(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per distinct (name, link, category) observed, with its artist_id.

    A row without a profile link stands for its name within its category.
    """
    obs, _ = materialize(
        observations(stored, landed)
        .withColumns(
            {
                "name_key": name_normaliser()(F.col("artist_name")),
                "link_key": link_id(F.col("artist_link")),
                "cat_key": category_key(F.col(CATEGORY)),
            }
        )
        .withColumn("node", F.coalesce(_named("l", "link_key"), _named("n", "cat_key", "name_key"), _named("n", "name_key"))),
        "artist-observations",
    )
    evidence = F.explode(F.array(_named("t", "name_key", "top_track_link"), _named("a", "name_key", "top_track_album_link")))
    edges = obs.select(F.col("node").alias("a"), evidence.alias("b")).where("a is not null and b is not null")
    labels = components(edges).withColumnRenamed("component", "label")
    counted = obs.groupBy("artist_name", "artist_link", CATEGORY, "node").agg(
        F.sum("stored_rows").alias("stored_rows"), F.sum("landed_rows").alias("landed_rows")
    )
    return counted.join(labels, "node", "left").select(
        F.coalesce("label", "node", F.concat(F.lit("r:"), F.xxhash64("artist_name", "artist_link", CATEGORY).cast("string"))).alias("artist_id"),
        "artist_name",
        "artist_link",
        CATEGORY,
        "stored_rows",
        "landed_rows",
    )
