"""Alarms for landed files that nobody announces in time.

Landings and notification messages arrive as two streams.  Both are dealt by object
version (bucket, key, sequencer), and the state of a version holds its open landings and the
earliest time at which a message named it.  A landing is raised once the clock of *both*
streams has passed its deadline, so it doesn't matter which stream is read first.

The clock of a stream is its newest row less ``lateness``; a row that arrives further behind
than that is dropped.  Any row moves the clock, also one that names nothing, so a quiet stream
needs a heartbeat now and then.  After a restart, alarms wait for a new row of each stream.
Versions that are named but haven't landed keep one
timestamp each in state, as they may still land.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lander.sources.notifications import notification_records
from lander.streaming.jobs import write_batch

VERSION = ["bucket", "object_key", "sequencer"]
ALARM_SCHEMA = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)


def unannounced(
    landings: DataFrame,
    messages: DataFrame,
    wait: dt.timedelta = dt.timedelta(hours=1),
    lateness: str = "10 minutes",
) -> DataFrame:
    """Each landing that no message received up to ``wait`` after it names, once its time is up.

    Whatever the record's event is, it announces the version it names; records without
    bucket, key or sequencer name none.  Landings without a time are left out.
    """
    wait_us = wait // dt.timedelta(microseconds=1)

    # Defined here so it is shipped to Python workers by value with the query.
    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        named, ids, times = state.get if state.exists else (None, [], [])
        waiting = list(zip(ids, times))
        for part in parts:
            landed = part.landed.astype(bool)
            waiting += zip(part.object_id[landed].tolist(), part.time_us[landed].tolist())
            named = min([*part.time_us[~landed].tolist(), *([] if named is None else [named])], default=None)
        waiting = [(i, t) for i, t in waiting if named is None or named > t + wait_us]
        clock = state.getCurrentWatermarkMs() * 1000
        due = [(i, t) for i, t in waiting if t + wait_us <= clock]
        waiting = [(i, t) for i, t in waiting if t + wait_us > clock]
        if waiting or named is not None:
            state.update((named, [i for i, _ in waiting], [t for _, t in waiting]))
        elif state.exists:
            state.remove()
        if waiting:
            # Rounded up to whole milliseconds.
            state.setTimeoutTimestamp(-(-(min(t for _, t in waiting) + wait_us) // 1000))
        if due:
            yield pd.DataFrame({"object_id": [i for i, _ in due], "bucket": key[0], "object_key": key[1], "time_us": [t for _, t in due]})

    landed = landings.withWatermark("last_modified", lateness).select(
        *VERSION, F.col("last_modified").alias("at"), F.coalesce("object_id", F.lit(-1)).alias("object_id"), F.lit(True).alias("landed")
    )
    records = notification_records(messages.withWatermark("received_at", lateness)).select(
        "bucket", F.col("decoded_key").alias("object_key"), "sequencer", F.col("received_at").alias("at"),
        F.lit(-1).cast("long").alias("object_id"), F.lit(False).alias("landed"),
    ).dropna(subset=VERSION)
    raised = (
        landed.unionByName(records).where(F.col("at").isNotNull()).withColumn("time_us", F.unix_micros("at"))
        .groupBy(*VERSION)
        .applyInPandasWithState(
            watch,
            outputStructType="object_id long, bucket string, object_key string, time_us long",
            stateStructType="named long, ids array<long>, times array<long>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    return raised.select("object_id", "bucket", "object_key", F.timestamp_micros("time_us").alias("last_modified"))


def start_alarms(
    landings: DataFrame, messages: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write each alarm once, in the micro-batch in which its time is up."""
    writer = (
        unannounced(landings, messages)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, out_path, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
