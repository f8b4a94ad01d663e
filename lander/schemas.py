"""Fixed schemas of the landing files, the artist table and the project tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The landing CSV: the unnamed chart-rank column, then 13 payload columns, by position.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("_c0", T.IntegerType(), True),
        T.StructField("artist_name", T.StringType(), True),
        T.StructField("popularity", T.IntegerType(), True),
        T.StructField("followers", T.IntegerType(), True),
        T.StructField("artist_link", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
        T.StructField("top_track", T.StringType(), True),
        T.StructField("top_track_album", T.StringType(), True),
        T.StructField("top_track_popularity", T.IntegerType(), True),
        T.StructField("top_track_release_date", T.StringType(), True),
        T.StructField("top_track_duration_ms", T.IntegerType(), True),
        T.StructField("top_track_explicit", T.BooleanType(), True),
        T.StructField("top_track_album_link", T.StringType(), True),
        T.StructField("top_track_link", T.StringType(), True),
    ]
)

LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]
PAYLOAD_COLUMNS = LANDING_COLUMNS[1:]
CATEGORY = "language_category"
LOAD_TIME = "ingest_datetime"
RANK = "_c0"

# The accumulated artist table: payload columns, the key's category, the load time.
ARTIST_TABLE_SCHEMA = T.StructType(
    [f for f in LANDING_SCHEMA.fields if f.name != RANK]
    + [
        T.StructField(CATEGORY, T.StringType(), True),
        T.StructField(LOAD_TIME, T.TimestampType(), True),
    ]
)
ARTIST_COLUMNS = [f.name for f in ARTIST_TABLE_SCHEMA.fields]
# Columns that identify a stored row when load time is ignored.
ROW_IDENTITY = PAYLOAD_COLUMNS + [CATEGORY]

# The header line of an artist file (the first, unnamed column is the chart rank).
ARTIST_HEADER = ",".join([""] + PAYLOAD_COLUMNS)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("object_id", T.LongType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

LANDING_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("object_id", T.LongType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("etag", T.StringType(), True),
        T.StructField("sequencer", T.StringType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
        T.StructField("content_type", T.StringType(), True),
    ]
)

NOTIFICATION_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# One object-created record of a notification body, as far as loads read it.
_OWNER = T.StructType([T.StructField("principalId", T.StringType(), True)])
NOTIFICATION_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("eventVersion", T.StringType(), True),
        T.StructField("eventSource", T.StringType(), True),
        T.StructField("awsRegion", T.StringType(), True),
        T.StructField("eventTime", T.StringType(), True),
        T.StructField("eventName", T.StringType(), True),
        T.StructField("userIdentity", _OWNER, True),
        T.StructField(
            "requestParameters",
            T.StructType([T.StructField("sourceIPAddress", T.StringType(), True)]),
            True,
        ),
        T.StructField("responseElements", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField(
            "s3",
            T.StructType(
                [
                    T.StructField("s3SchemaVersion", T.StringType(), True),
                    T.StructField("configurationId", T.StringType(), True),
                    T.StructField(
                        "bucket",
                        T.StructType(
                            [
                                T.StructField("name", T.StringType(), True),
                                T.StructField("ownerIdentity", _OWNER, True),
                                T.StructField("arn", T.StringType(), True),
                            ]
                        ),
                        True,
                    ),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType(), True),
                                T.StructField("size", T.LongType(), True),
                                T.StructField("eTag", T.StringType(), True),
                                T.StructField("sequencer", T.StringType(), True),
                            ]
                        ),
                        True,
                    ),
                ]
            ),
            True,
        ),
    ]
)
NOTIFICATION_BODY_SCHEMA = T.StructType(
    [T.StructField("Records", T.ArrayType(NOTIFICATION_RECORD_SCHEMA), True)]
)
