"""Category learning (held-out accuracy) and artist identity resolution (built rows)."""

from __future__ import annotations

import unicodedata

import model as M
from pyspark.sql import functions as F

from lander.jobs import learn
from lander.ml import category, identity
from lander.schemas import ARTIST_TABLE_SCHEMA
from lander.sources import tables


def test_category_accuracy_on_labelled_keys(spark, root):
    pred = learn.category_from_content(spark, root)
    keys = tables.landing_lines(spark, root).select("object_id", "object_key").distinct()
    scored = pred.join(keys, "object_id").withColumn("kc", F.substring_index("object_key", "_", 1))
    row = scored.where(F.col("kc").isin(category.LABELS)).agg(
        F.avg((F.col("kc") == F.col("predicted_category")).cast("double")).alias("acc")
    ).first()
    assert row["acc"] >= 0.85
    bad = pred.where(~F.col("predicted_category").isin(category.LABELS) | ~F.col("confidence").between(0, 1))
    assert bad.count() == 0


def test_category_is_deterministic(spark, root):
    a = learn.category_from_content(spark, root)
    b = learn.category_from_content(spark, root)
    assert a.exceptAll(b).count() == 0


LANDED = "artist_name string, artist_link string, top_track_link string, top_track_album_link string, object_key string"


def _row(name, link, cat, track=None):
    return (name, 50, 1000, link, "['k-pop']", "t", None, 10, "2020", 1000, False, None, track, cat, None)


def test_identity_groups_renamed_and_relinked(spark):
    # Made-up artists for the test: one renamed (NFD form, spaces), one re-linked,
    # two unrelated artists that share a generic name.
    nfd = unicodedata.normalize("NFD", "Hanée")
    stored = spark.createDataFrame(
        [
            _row("Hanée", "https://x/artist/A1", "korean"),
            _row("  " + nfd, "https://x/artist/A1", "korean"),
            *[_row("Solo Star", f"https://x/artist/B{i}", "korean", "https://x/track/7") for i in range(1, 5)],
            _row("Echo", "https://x/artist/C1", "korean"),
            _row("Echo", "https://x/artist/C2", "korean"),
            _row("Echo", "https://x/artist/C3", "korean"),
            _row(None, None, "korean"),
        ],
        ARTIST_TABLE_SCHEMA,
    )
    landed = spark.createDataFrame([], LANDED)
    out = {(r["artist_name"], r["artist_link"]): r["artist_id"] for r in identity.resolve_artists(stored, landed).collect()}
    assert out[("Hanée", "https://x/artist/A1")] == out[("  " + nfd, "https://x/artist/A1")]
    assert len({out[("Solo Star", f"https://x/artist/B{i}")] for i in range(1, 5)}) == 1
    echo = {out[("Echo", f"https://x/artist/C{i}")] for i in (1, 2, 3)}
    assert len(echo) == 3
    assert out[(None, None)] is not None


def test_identity_counts_stored_and_landed_artist_files(spark, root):
    out = learn.artist_identity_resolution(spark, root).groupBy().agg(F.sum("stored_rows"), F.sum("landed_rows")).first()
    lines = M.load(root, "landing_lines")
    first = lines[lines.line_no == 0]
    headers = first.line.str.removesuffix("\r").str.removeprefix("\ufeff")
    ranked, unranked = first[headers == M.HEADER], first[headers == M.HEADER.removeprefix(",")]
    assert len(ranked) and len(unranked)
    files = [*ranked.object_id, *unranked.object_id]
    assert out[0] == len(M.load(root, "stored_artists"))
    assert out[1] == len(M.records(lines[lines.object_id.isin(files)]))
