"""Interleave the documents of several sources at target weights, without losing any.

Each source is cut into blocks of equal text size.  A source with weight ``w`` out of a
period of ``W`` slots gives its i-th block a release time of ``floor(i * W / w)`` and a
deadline of ``ceil((i + 1) * W / w)``; running the earliest deadline among released
blocks keeps every source less than one block from its share at every slot.  The
schedule repeats after one period, so only one period is worked out, and each document
finds its slot from its own block number.  When a source runs out, the others go on at
their weights among themselves from that slot.

Defined cases: sources without a weight of their own, null included, share the weight of
``OTHERS`` as if they were one source; null and empty texts take the room of one
character; a document larger than a block takes several slots and stands at the first;
rows are never dropped or repeated; columns named ``pool``, ``block``, ``slot`` or
``place`` are replaced.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lander.sources.tables import read_table

OTHERS = ""
BLOCK_CHARS = 100_000
ROWS_PER_GROUP = 10_000
WEIGHTS = {"src0": 15, "src1": 10, "src2": 10, "src3": 5, OTHERS: 60}


def one_period(weights: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks within one period of ``sum(weights)`` slots."""
    period = sum(weights.values())
    waiting = [(0, math.ceil(period / w), name, 0) for name, w in weights.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {name: [] for name in weights}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, i = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, i))
        _, name, i = heapq.heappop(ready)
        slots[name].append(slot)
        if i + 1 < weights[name]:
            release = (i + 1) * period // weights[name]
            heapq.heappush(waiting, (release, math.ceil((i + 2) * period / weights[name]), name, i + 1))
    return slots


def stretches(weights: dict[str, int], blocks: dict[str, int]) -> list[tuple]:
    """Rows (pool, first block, end block, first slot, period, slots) until all blocks have a slot.

    A new stretch begins where a source has no further block, so there are no more
    stretches than sources.
    """
    done, start, rows = dict.fromkeys(weights, 0), 0, []
    while active := {s: w for s, w in weights.items() if done[s] < blocks.get(s, 0)}:
        common = math.gcd(*active.values())
        active = {s: w // common for s, w in active.items()}
        period, slots = sum(active.values()), one_period(active)
        # The slot at which each source would need a block that it doesn't have.
        lacks = {s: divmod(blocks[s] - done[s], w) for s, w in active.items()}
        end = min(full * period + slots[s][rest] for s, (full, rest) in lacks.items())
        for s, w in active.items():
            used = end // period * w + sum(x < end % period for x in slots[s])
            rows.append((s, done[s], done[s] + used, start, period, slots[s]))
            done[s] += used
        start += end
    return rows


PLACE = ("pool", "block", "slot", "place")


def _placed(docs: DataFrame, weights: dict[str, int], size: Column, source: str, block: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``_doc``, with its place in the mix."""
    if not weights or min(weights.values()) < 1:
        raise ValueError("weights must be positive whole numbers")
    weights = {OTHERS: 1} | weights
    spark = docs.sparkSession
    groups = docs.count() // ROWS_PER_GROUP + 1
    named = [s for s in weights if s != OTHERS]
    keyed = docs.select(
        F.struct(*docs.columns).alias("_doc"),
        F.when(F.col(source).isin(named), F.col(source)).otherwise(OTHERS).alias("pool"),
        F.greatest(size, F.lit(1)).cast("long").alias("_size"),
        F.xxhash64(*docs.columns).alias("place"),
    )
    # Sources are cut into groups of bounded size, so a hot one doesn't meet in one task.
    keyed = keyed.withColumn("_group", F.pmod("place", F.lit(groups)))
    totals = keyed.groupBy("pool", "_group").agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy("pool").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    blocks = {r.pool: -(-r.chars // block) for r in totals.groupBy("pool").agg(F.sum("_total").alias("chars")).collect()}
    plan = spark.createDataFrame(
        stretches(weights, blocks), "_pool string, _first long, _end long, _start long, _period long, _slots array<int>"
    )
    within = Window.partitionBy("pool", "_group").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("block") - F.col("_first")
    share = F.size("_slots")
    return (
        keyed.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
        .join(offsets.drop("_total"), ["pool", "_group"])
        .withColumn("block", F.floor((F.col("_before") + F.col("_offset")) / block))
        .join(
            F.broadcast(plan),
            (F.col("pool") == F.col("_pool")) & (F.col("block") >= F.col("_first")) & (F.col("block") < F.col("_end")),
        )
        .withColumn("slot", F.col("_start") + F.floor(at / share) * F.col("_period") + F.get("_slots", (at % share).cast("int")))
        .select("_doc", *PLACE)
    )


def mixed(
    docs: DataFrame, weights: dict[str, int], size: Column, source: str = "source", block: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` with ``pool``, ``block``, ``slot`` and ``place``; order by the last two.

    ``weights`` are whole numbers of slots in a period, one for each named source.
    """
    placed = _placed(docs, weights, size, source, block)
    return placed.select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c not in PLACE], *PLACE)


def in_mixed_order(docs: DataFrame, weights: dict[str, int] = WEIGHTS) -> DataFrame:
    """``docs`` sorted so that reading them in order meets the sources at their weights."""
    placed = _placed(docs, weights, F.length("text"), "source", BLOCK_CHARS)
    return placed.orderBy("slot", "place").select("_doc.*")


def document_slots(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document of the ``documents`` table in the mix of its sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    return mixed(docs, WEIGHTS, F.coalesce("chars", F.lit(1)))
