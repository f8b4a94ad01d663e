"""Remove byte passages that an earlier document holds too.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller id is
removed, wherever it stands.  Such strings are the equal groups that a sort of all
suffixes by their first ``LENGTH`` bytes would give.  Only groups matter here, not their
order, so the most-significant-digit passes deal suffixes out instead of sorting them:

1. Neighbouring suffixes whose ``LENGTH`` bytes hold the same least 16-byte digit form a
   run.  One row per run goes to the bucket of that digit, with a digest of all the run's
   strings.  Runs that agree as a whole are settled: the smallest id keeps them.
2. Only where a bucket holds different runs can they agree in part.  One copy of each of
   those runs goes on to the next pass, which does the same with 32-byte digits.  Common
   phrases end there, as the text around them differs.
3. What still meets a different run deals out its suffixes one by one, by their full
   ``LENGTH`` bytes.

Matches are by 64-bit digests.  Defined cases: null and short texts lose nothing; rows
without an id neither lose nor claim anything; rows that share an id don't remove each
other's text; matches never cross documents; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lander.session import materialize
from lander.sources.tables import read_table

LENGTH = 50
DIGITS = (16, 32)
#: Longer texts are worked on in parts of so many bytes.
PART = 1 << 22
ROWS_AT_ONCE = 200_000


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64, in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def _digests(data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Digests of the ``LENGTH`` bytes, and of each of the ``DIGITS``, from each position on.

    Those of 1, 2, 4, ... bytes are each made from the ones before; ``LENGTH`` bytes are
    put together from them.  Up to eight bytes fit into a value as they are.
    """
    strings, digits, done, width = None, [], 0, 1
    step = data.astype(np.uint64)
    while True:
        if width in DIGITS:
            digits.append(step)
        if LENGTH & width:
            part = step[done:]
            strings = part if strings is None else _mix(strings[: len(part)] * np.uint64(0x9E3779B97F4A7C15) + part)
            done += width
        if 2 * width > LENGTH:
            return strings, digits
        if width < 8:
            step = step[:-width] | (step[width:] << np.uint64(8 * width))
        else:
            step = _mix(step[:-width] * np.uint64(0xC2B2AE3D27D4EB4F) + step[width:])
        width *= 2
        if width == 8:
            step = _mix(step)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` neighbouring values from each position on."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Runs:
    """The runs of one digit length in a part of a text: first positions, digits and digests."""

    def __init__(self, strings: np.ndarray, digits: np.ndarray, width: int):
        digits = _least(digits, LENGTH - width + 1)
        self.first = np.append(0, np.flatnonzero(digits[1:] != digits[:-1]) + 1)
        self.digits = digits[self.first]
        self.digests = _mix(np.add.reduceat(_mix(strings + digits), self.first))
        self.sizes = np.diff(np.append(self.first, len(strings)))

    def starts_in(self, digests: np.ndarray) -> np.ndarray:
        """Which positions lie in runs with one of these digests."""
        return np.repeat(np.isin(self.digests.view(np.int64), digests), self.sizes)


def runs(text: str | None, levels: Iterable[int]) -> Iterator[tuple[np.ndarray, dict[int, Runs]]]:
    """By part of the text: string digests, and the runs of the digit lengths asked for."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(data) - LENGTH + 1, PART):
        strings, digits = _digests(data[start : start + PART + LENGTH - 1])
        yield strings, {level: Runs(strings, digits[level], DIGITS[level]) for level in levels}


def _numbered(ids: list[int], found: list[np.ndarray], name: str) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": np.repeat(ids, [len(f) for f in found]), name: np.concatenate(found).view(np.int64)})


def _run_rows(docs: DataFrame, level: int) -> DataFrame:
    """The runs of a digit length; after the first, those that touch a run listed in ``partial``."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.iloc[start : start + 500]
                ids, digits, digests = [], [], []
                for i, text, partial in zip(some.doc_id, some.text, some.partial):
                    for _, levels in runs(text, range(max(level - 1, 0), level + 1)):
                        own, keep = levels[level], slice(None)
                        if level:
                            keep = np.logical_or.reduceat(levels[level - 1].starts_in(partial), own.first)
                        ids.append(i)
                        digits.append(own.digits[keep])
                        digests.append(own.digests[keep])
                if ids:
                    yield _numbered(ids, digits, "digit").assign(run=np.concatenate(digests).view(np.int64))

    return docs.select("doc_id", "text", "partial").mapInPandas(deal, "doc_id long, digit long, run long")


def _string_rows(docs: DataFrame) -> DataFrame:
    """The string digests of the last pass's runs listed in ``partial``."""
    last = len(DIGITS) - 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, found, size = [], [], 0
        for batch in batches:
            for i, text, partial in zip(batch.doc_id, batch.text, batch.partial):
                for strings, levels in runs(text, [last]):
                    found.append(strings[levels[last].starts_in(partial)])
                    ids.append(i)
                    size += len(found[-1])
                if size >= ROWS_AT_ONCE:
                    yield _numbered(ids, found, "string")
                    ids, found, size = [], [], 0
        if found:
            yield _numbered(ids, found, "string")

    return docs.select("doc_id", "text", "partial").mapInPandas(deal, "doc_id long, string long")


def covered(text: str | None, whole: list[np.ndarray], strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's bytes, and which of them belong to the listed runs of each pass or strings."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edge = np.zeros(len(data) + 1, np.int32)
    at = 0
    used = [level for level, own in enumerate(whole) if len(own)]
    for digests, levels in runs(text, used) if len(strings) or used else ():
        hit = np.isin(digests.view(np.int64), strings)
        for level in used:
            hit |= levels[level].starts_in(whole[level])
        starts = np.flatnonzero(hit) + at
        edge[starts] += 1
        edge[starts + LENGTH] -= 1
        at += len(digests)
    return data, np.cumsum(edge[:-1]) > 0


def _marks(rows: DataFrame) -> DataFrame:
    """Per document: runs that an earlier one holds as a whole, and those that may agree in part."""
    same, bucket = Window.partitionBy("digit", "run"), Window.partitionBy("digit")
    dealt = (
        rows.repartition("digit")
        .withColumns({
            "shared": F.min("doc_id").over(bucket) != F.max("doc_id").over(bucket),
            "mixed": F.min("run").over(bucket) != F.max("run").over(bucket),
        })
        # Most buckets hold runs of one document, which has nothing to lose there.
        .where("shared")
        .withColumn("first", F.min("doc_id").over(same))
        .withColumn("settled", F.col("first") < F.col("doc_id"))
        .where(F.col("settled") | F.col("mixed"))
    )
    marks, _ = materialize(
        dealt.groupBy("doc_id").agg(
            F.collect_set(F.when(F.col("settled"), F.col("run"))).alias("whole"),
            F.collect_set(F.when(~F.col("settled"), F.col("run"))).alias("partial"),
        ),
        "repeated-runs",
    )
    return marks


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): what each document keeps, as bytes."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    long = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    found, due = docs, long.withColumn("partial", F.lit(None).cast("array<long>"))
    for level in range(len(DIGITS)):
        marks = _marks(_run_rows(due, level))
        found = found.join(marks.select("doc_id", F.col("whole").alias(f"whole_{level}")), "doc_id", "left")
        due = long.join(marks.where(F.size("partial") > 0).select("doc_id", "partial"), "doc_id")
    repeated, _ = materialize(
        _string_rows(due).withColumn("first", F.min("doc_id").over(Window.partitionBy("string")))
        .where(F.col("first") < F.col("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("string").alias("strings")),
        "repeated-strings",
    )
    wholes = [f"whole_{level}" for level in range(len(DIGITS))]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            rows = []
            for i, t, own, *whole in zip(batch.doc_id, batch.text, batch.strings, *[batch[w] for w in wholes]):
                data, gone = covered(t, [none if w is None else w for w in whole], none if own is None else own)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((i, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.join(repeated, "doc_id", "left").select("doc_id", "text", "strings", *wholes).mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every one of the ``documents`` an earlier one holds, and a digest of the rest."""
    kept = without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
