"""Loads read the lines of landed files once, however often they look at them."""

from __future__ import annotations

from pyspark.sql import functions as F

from lander.plans import loads
from lander.schemas import LANDING_LINES_SCHEMA, LANDING_OBJECTS_SCHEMA, NOTIFICATION_MESSAGES_SCHEMA

# Made-up files; one record has a line break in quotes.
FILES = {1: ["h", '1,"A', 'B",5', "2,C,6"], 2: ["h", "1,D,7"]}
LINES = [(i, "b", "k_a", n, text) for i, texts in FILES.items() for n, text in enumerate(texts)]


def counted(spark, lines):
    reads = spark.sparkContext.accumulator(0)

    def see(line):
        reads.add(1)
        return line

    return lines.withColumn("line", F.udf(see, "string").asNondeterministic()("line")), reads


def names(table):
    return sorted(r.artist_name for r in table.collect())


def test_notified_load_reads_named_lines_once(spark, tmp_path):
    def frame(schema, **given):
        return spark.createDataFrame([tuple(given.get(f.name) for f in schema.fields)], schema)

    objects = frame(LANDING_OBJECTS_SCHEMA, object_id=1, bucket="b", object_key="k_a", sequencer="01")
    body = '{"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "k_a", "sequencer": "01"}}}]}'
    messages = frame(NOTIFICATION_MESSAGES_SCHEMA, message_id=1, body=body)
    lines, reads = counted(spark, spark.createDataFrame(LINES, LANDING_LINES_SCHEMA))
    assert names(loads.ingest_notified(messages, lines, objects, str(tmp_path / "t")).table) == ["A\nB", "C"]
    assert reads.value <= len(LINES)
