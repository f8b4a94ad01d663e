"""Jobs that compare landed files with the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.functions.keys import key_category
from lander.jobs.table import HOT_BUCKET, HOT_CATEGORY, HOT_KEY
from lander.operators import history
from lander.operators import landing as lops
from lander.plans.loads import latest_version_id, object_lines
from lander.schemas import CATEGORY, PAYLOAD_COLUMNS
from lander.sources import tables
from lander.sources.landing import landing_records, record_checks, typed_rows


def validate_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records whose fields do not fit the 14-column landing schema."""
    records = landing_records(tables.landing_lines(spark, root))
    return lops.validation_problems(record_checks(records))


def changed_artists(spark: SparkSession, root: str) -> DataFrame:
    """New, unchanged or changed artists of the newest hot file against stored rows."""
    oid = latest_version_id(tables.landing_objects(spark, root), HOT_BUCKET, HOT_KEY)
    batch = typed_rows(landing_records(object_lines(tables.landing_lines(spark, root), [oid])))
    stored = tables.stored_artists(spark, root).where(F.col(CATEGORY) == HOT_CATEGORY)
    return lops.changed_artists(batch.select(*PAYLOAD_COLUMNS), stored)


def landed_vs_stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category: landed typed rows (all and latest versions) against stored rows."""
    typed = landing_records(tables.landing_lines(spark, root)).select("object_id", "object_key")
    latest = lops.latest_object_version(tables.landing_objects(spark, root)).select("object_id")
    return lops.landed_vs_stored(typed, latest, tables.stored_artists(spark, root))


def approx_stored_share(spark: SparkSession, root: str) -> DataFrame:
    """Per category: share of landed typed rows the table already holds."""
    typed = typed_rows(landing_records(tables.landing_lines(spark, root)))
    landed = typed.select(*PAYLOAD_COLUMNS, key_category(F.col("object_key")).alias(CATEGORY))
    return lops.held_share(landed, tables.stored_artists(spark, root))


def chart_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which artists entered, left, rose or fell in each re-uploaded chart file."""
    typed = typed_rows(landing_records(tables.landing_lines(spark, root)))
    return history.chart_changes(typed, tables.landing_objects(spark, root))
