"""Readers for the landing-zone tables kept as Parquet under one root folder.

``landing_objects``   one row per object version in a landing bucket
``landing_lines``     one row per physical text line of a landed object
``notification_messages``  one row per message delivered to the load handler
``stored_artists``    the accumulated artist table as earlier loads left it
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def landing_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_objects")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def notification_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "notification_messages")


def stored_artists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_artists")
