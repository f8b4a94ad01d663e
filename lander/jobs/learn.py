"""Jobs that learn from the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lander.ml import category, identity
from lander.sources import tables
from lander.sources.landing import landing_records, ranked_artist_records, typed_rows


def category_from_content(spark: SparkSession, root: str) -> DataFrame:
    """Predict each landed typed row's language category from its content."""
    model = category.fit(tables.stored_artists(spark, root))
    typed = typed_rows(landing_records(tables.landing_lines(spark, root)))
    return category.predict(model, typed, ["object_id", "line_no"])


def artist_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Group stored and landed rows that denote the same artist.

    Landed rows come from artist files, with or without the rank column; other files
    carry no artist names.
    """
    typed = typed_rows(ranked_artist_records(tables.landing_lines(spark, root)))
    return identity.resolve_artists(tables.stored_artists(spark, root), typed)
