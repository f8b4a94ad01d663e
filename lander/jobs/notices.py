"""Jobs over delivered notification messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lander.jobs.scans import NOTIFICATION_RECORDS_CTE
from lander.operators import notices as nops
from lander.sources import tables
from lander.sources.notifications import first_record_fields, notification_records


def _records(spark: SparkSession, root: str) -> DataFrame:
    return notification_records(tables.notification_messages(spark, root))


def json_extract(spark: SparkSession, root: str) -> DataFrame:
    """Bucket and key of each message's first record, read from its JSON text."""
    return first_record_fields(tables.notification_messages(spark, root), 0)


def nested_access(spark: SparkSession, root: str, index: int = 1) -> DataFrame:
    """Bucket and key of the record at ``index`` (the second by default)."""
    return first_record_fields(tables.notification_messages(spark, root), index)


def handle_object_created(spark: SparkSession, root: str) -> DataFrame:
    return nops.handle_object_created(tables.notification_messages(spark, root))


def dedupe_notifications(spark: SparkSession, root: str) -> DataFrame:
    return nops.dedupe_notifications(_records(spark, root))


def unnotified_objects(spark: SparkSession, root: str) -> DataFrame:
    return nops.unnotified_objects(tables.landing_objects(spark, root), _records(spark, root))


def orphan_notifications(spark: SparkSession, root: str) -> DataFrame:
    return nops.orphan_notifications(_records(spark, root), tables.landing_objects(spark, root))


def reloaded_objects(spark: SparkSession, root: str) -> DataFrame:
    return nops.reloaded_objects(_records(spark, root), tables.landing_objects(spark, root))


def ignored_records(spark: SparkSession, root: str) -> DataFrame:
    return nops.ignored_records(_records(spark, root))


def notification_delay_daily(spark: SparkSession, root: str) -> DataFrame:
    return nops.notification_delay_daily(_records(spark, root))


def key_encoding_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return nops.key_encoding_mismatch(_records(spark, root))


def unusable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages the handler cannot turn into a load, with the reason."""
    return nops.unusable_messages(tables.notification_messages(spark, root))


# Reference SQL (DuckDB dialect), over views named like the tables.
IGNORED_RECORDS_SQL = NOTIFICATION_RECORDS_CTE + (
    "SELECT message_id, record_index,"
    " json_extract_string(r, '$.s3.bucket.name') AS bucket,"
    " json_extract_string(r, '$.s3.object.key') AS object_key,"
    " json_extract_string(r, '$.s3.object.sequencer') AS sequencer,"
    " received_at FROM recs WHERE record_index >= 1"
)

# Records with the fields the matching jobs use; the key URL-decoded ('+' is a space).
_NAMED_RECORDS = NOTIFICATION_RECORDS_CTE + (
    ", named AS (SELECT message_id, received_at, record_index,"
    " json_extract_string(r, '$.s3.bucket.name') AS bucket,"
    " json_extract_string(r, '$.s3.object.key') AS raw_key,"
    " url_decode(replace(json_extract_string(r, '$.s3.object.key'), '+', ' ')) AS decoded_key,"
    " json_extract_string(r, '$.s3.object.sequencer') AS sequencer,"
    " json_extract_string(r, '$.eventName') AS event_name,"
    " TRY_CAST(json_extract_string(r, '$.eventTime') AS TIMESTAMPTZ) AS event_time"
    " FROM recs) "
)
FIRST_RECORD_FIELDS_SQL = (
    "SELECT message_id,"
    " CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[0].s3.bucket.name') END AS bucket,"
    " CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[0].s3.object.key') END AS object_key"
    " FROM notification_messages"
)
SECOND_RECORD_FIELDS_SQL = (
    "SELECT message_id,"
    " CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[1].s3.bucket.name') END AS bucket,"
    " CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[1].s3.object.key') END AS object_key"
    " FROM notification_messages"
)
EVENT_DELIVERIES_SQL = _NAMED_RECORDS + (
    "SELECT bucket, decoded_key, sequencer, event_name, COUNT(*) AS deliveries,"
    " MIN(received_at) AS first_received, MAX(received_at) AS last_received,"
    " arg_min(message_id, (received_at, message_id)) AS first_message_id"
    " FROM named GROUP BY bucket, decoded_key, sequencer, event_name"
)
UNMATCHED_RECORDS_SQL = _NAMED_RECORDS + (
    "SELECT message_id, record_index, bucket, decoded_key, sequencer, event_name FROM named n"
    " WHERE NOT EXISTS (SELECT 1 FROM landing_objects o WHERE o.bucket = n.bucket"
    " AND o.object_key = n.decoded_key AND o.sequencer = n.sequencer)"
)
UNNAMED_OBJECTS_SQL = _NAMED_RECORDS + (
    "SELECT * FROM landing_objects o WHERE NOT EXISTS (SELECT 1 FROM named n"
    " WHERE o.bucket = n.bucket AND o.object_key = n.decoded_key AND o.sequencer = n.sequencer)"
)
NAMED_TWICE_SQL = _NAMED_RECORDS + (
    "SELECT o.object_id, o.bucket, o.object_key, COUNT(*) AS times_named"
    " FROM named n JOIN landing_objects o ON o.bucket = n.bucket"
    " AND o.object_key = n.decoded_key AND o.sequencer = n.sequencer"
    " GROUP BY o.object_id, o.bucket, o.object_key HAVING COUNT(*) >= 2"
)
ENCODING_MISMATCH_SQL = _NAMED_RECORDS + (
    "SELECT message_id, record_index, raw_key, split_part(raw_key, '_', 1) AS raw_category,"
    " split_part(decoded_key, '_', 1) AS decoded_category FROM named"
    " WHERE raw_key IS NOT NULL AND split_part(raw_key, '_', 1) <> split_part(decoded_key, '_', 1)"
)
DAILY_DELAY_SQL = _NAMED_RECORDS + (
    "SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, COUNT(*) AS records,"
    " COUNT(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 3600) AS late,"
    " MAX((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_delay_s"
    " FROM named WHERE event_time IS NOT NULL GROUP BY 1"
)
LOAD_ARGUMENTS_SQL = NOTIFICATION_RECORDS_CTE + (
    "SELECT message_id, received_at,"
    " json_extract_string(recs, '$[0].s3.bucket.name') AS bucket_name,"
    " json_extract_string(recs, '$[0].s3.object.key') AS object_key,"
    " TRY_CAST(json_extract(recs, '$[0].s3.object.size') AS BIGINT) AS object_size,"
    " json_extract_string(recs, '$[0].s3.object.sequencer') AS sequencer,"
    " json_extract_string(recs, '$[0].eventName') AS event_name,"
    " TRY_CAST(json_extract_string(recs, '$[0].eventTime') AS TIMESTAMPTZ) AS event_time,"
    " CAST(json_array_length(recs) AS INTEGER) AS record_count"
    " FROM docs WHERE json_array_length(recs) > 0"
)
