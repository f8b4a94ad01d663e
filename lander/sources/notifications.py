"""Object-created notifications as a table of records.

A message body is JSON holding ``{"Records": [record, ...]}``.  Parsing happens with
``from_json`` against a fixed schema, so malformed, empty or truncated bodies become
null instead of failing the job, and ``posexplode`` turns every record of every message
into its own row in one distributed pass; nothing is looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lander.functions.keys import decode_key
from lander.schemas import NOTIFICATION_BODY_SCHEMA


STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(body: Column | str) -> Column:
    """The body as a struct with a ``Records`` array; null when it is not one JSON object.

    The JSON reader stops after the first complete value.  Read as the only element of an
    array, a truncated body, or one with text or another document after it, doesn't parse.
    """
    c = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(NOTIFICATION_BODY_SCHEMA), STRICT_JSON)
    return F.when((F.size(parsed) == 1) & c.rlike(r"^\s*\{"), F.get(parsed, 0))


def event_time(text: Column) -> Column:
    """ISO-8601 event time text (``...Z``) as a timestamp; null when unparsable."""
    return text.try_cast("timestamp")


def notification_records(messages: DataFrame) -> DataFrame:
    """One row per record of every message whose body holds a ``Records`` array.

    Columns: message_id, received_at, record_index (0-based), bucket, object_key (as
    given, URL-encoded), decoded_key, object_size, etag, sequencer, event_name,
    event_time_text, event_time.
    """
    parsed = messages.select(
        "message_id", "received_at", parse_body("body").alias("doc")
    )
    exploded = parsed.select(
        "message_id",
        "received_at",
        F.posexplode(F.col("doc.Records")).alias("record_index", "r"),
    )
    return exploded.select(
        "message_id",
        "received_at",
        F.col("record_index").cast("int").alias("record_index"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("object_key"),
        decode_key(F.col("r.s3.object.key")).alias("decoded_key"),
        F.col("r.s3.object.size").alias("object_size"),
        F.col("r.s3.object.eTag").alias("etag"),
        F.col("r.s3.object.sequencer").alias("sequencer"),
        F.col("r.eventName").alias("event_name"),
        F.col("r.eventTime").alias("event_time_text"),
        event_time(F.col("r.eventTime")).alias("event_time"),
    )


def first_record_fields(messages: DataFrame, index: int = 0) -> DataFrame:
    """Per message, the bucket and key of the record at ``index``; null when absent.

    ``get`` returns null past the end of the array instead of raising, so messages
    with fewer records, empty arrays or unparsable bodies simply give nulls.
    """
    rec = F.get(parse_body("body").getField("Records"), index)
    return messages.select(
        "message_id",
        rec.getField("s3").getField("bucket").getField("name").alias("bucket"),
        rec.getField("s3").getField("object").getField("key").alias("object_key"),
    )
