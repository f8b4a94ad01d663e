"""Pack tokenised documents into as few training sequences as possible (best-two-fit).

A sequence is filled greedily with the largest document that fits; then its smallest
document gives way to two unpacked ones if those fill the room better.  Every task packs
the documents it tokenises, and hands on only those in sequences with much room left;
these few meet in a second round.  Only documents longer than a sequence are cut: their
first piece takes the odd length, all others are full sequences.

Documents that come in an order worth keeping, such as a mix of sources, are packed by
consecutive stretches of it instead, and the sequences are numbered along that order.

Defined cases: null and empty texts are an end mark alone; repeated rows and null ids are
packed each like any other; columns besides the key and the text don't pass through.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.llm.tokens import Encoder
from lander.session import materialize
from lander.sources.tables import read_table

CAPACITY = 1024
END = 2
POOL_TOKENS = 8_000_000
STRETCH_TOKENS = 1_000_000
PIECES_PER_GROUP = 10_000
#: Sequences with more room than this part of their capacity are packed again.
ROOM = 1 / 64

PIECE = pa.schema([
    ("key", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECE_DDL = "key long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions in ``lengths`` by sequence; no length exceeds ``capacity``."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        waiting[n].append(i)
    # Bit n is set while a document of length n waits.
    there = sum(1 << n for n in waiting)

    def largest(room: int) -> int:
        return (there & ((2 << room) - 1)).bit_length() - 1

    def take(n: int) -> int:
        nonlocal there
        i = waiting[n].pop()
        if not waiting[n]:
            there &= ~(1 << n)
        return i

    sequences = []
    while there:
        sequence, room = [], capacity
        while room and (n := largest(room)) > 0:
            sequence.append(take(n))
            room -= n
        if room:
            smallest = lengths[sequence[-1]]
            best, pair, room = smallest, None, room + smallest
            n = largest(room - 1)
            while n > 0 and 2 * n > best and best < room:
                other = largest(min(room - n, n))
                if other == n and len(waiting[n]) < 2:
                    other = largest(n - 1)
                if other > 0 and n + other > best:
                    best, pair = n + other, (n, other)
                n = largest(n - 1)
            if pair:
                back = sequence.pop()
                sequence += [take(n) for n in pair]
                waiting[smallest].append(back)
                there |= 1 << smallest
        sequences.append(sequence)
    return sequences


def pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(piece, start, ids) of one document; only the first piece may be short."""
    first = (len(ids) - 1) % capacity + 1
    for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
        yield piece, start, ids[start : start + (capacity if piece else first)]


class _Packer:
    """Packs the pieces one task meets; ``last`` leaves nothing for a later round."""

    def __init__(self, capacity: int, last: bool):
        self.capacity, self.last, self.made = capacity, last, 0
        self.pool: list[tuple] = []
        self.tokens = 0
        self.ready: list[tuple] = []

    def _close(self, rows: list[tuple]) -> None:
        # Numbers of the second round are negative, so the rounds never share one.
        number = (TaskContext.get().partitionId() << 33) + self.made
        offset = 0
        for row in rows:
            self.ready.append((*row, -1 - number if self.last else number, offset))
            offset += row[3]
        self.made += 1

    def add(self, key, piece: int, start: int, length: int, ids: bytes) -> None:
        row = (key, piece, start, length, ids)
        if length == self.capacity:
            self._close([row])
            return
        self.pool.append(row)
        self.tokens += length
        if self.tokens >= POOL_TOKENS and not self.last:
            self.pack(final=False)

    def pack(self, final: bool) -> None:
        pool, self.pool, self.tokens = self.pool, [], 0
        for sequence in best_two_fit([r[3] for r in pool], self.capacity):
            rows = [pool[i] for i in sequence]
            used = sum(r[3] for r in rows)
            if final and self.last or self.capacity - used <= ROOM * self.capacity:
                self._close(rows)
            elif final:
                self.ready += [(*r, None, None) for r in rows]
            else:
                self.pool += rows
                self.tokens += used
        if not final and self.tokens >= POOL_TOKENS // 2:
            # What is left doesn't combine any better with more of its kind.
            self.ready += [(*r, None, None) for r in self.pool]
            self.pool, self.tokens = [], 0

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.ready) >= least:
            columns = list(zip(*self.ready)) or [[]] * len(PIECE)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE)], schema=PIECE)
            self.ready = []


class _StretchPacker(_Packer):
    """Packs one stretch after the other, each by itself.

    A sequence stands in its stretch where its longest piece does.
    """

    def __init__(self, capacity: int):
        super().__init__(capacity, last=False)

    def add(self, key, piece: int, start: int, length: int, ids: bytes) -> None:
        self.pool.append((key, piece, start, length, ids))
        self.tokens += length
        if self.tokens >= STRETCH_TOKENS:
            self.pack(final=False)

    def pack(self, final: bool) -> None:
        pool, self.pool, self.tokens = self.pool, [], 0
        for sequence in sorted(best_two_fit([r[3] for r in pool], self.capacity), key=lambda s: s[0]):
            self._close([pool[i] for i in sorted(sequence)])


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end: int = END,
    order: Sequence[Column] = (),
) -> DataFrame:
    """One row per piece: ``key, piece, start, length, ids, sequence_id, offset``.

    ``tokenizer`` is the JSON text that defines the tokeniser.  ``ids`` holds
    little-endian unsigned 32-bit token ids, the document's last one being ``end``.
    With ``order``, sequences by ascending ``sequence_id`` follow the documents in it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    packers = _StretchPacker if order else partial(_Packer, last=False)

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(shared.value), packers(capacity)
        for batch in batches:
            for k, t in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoder.ids(t.as_py() or ""), np.array([end], "<u4"))
                for piece, start, own in pieces(ids, capacity):
                    packer.add(k.as_py(), piece, start, len(own), own.tobytes())
                yield from packer.batches(2000)
        packer.pack(final=True)
        yield from packer.batches(1)

    def second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, last=True)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns[:5])):
                packer.add(*row)
            yield from packer.batches(2000)
        packer.pack(final=True)
        yield from packer.batches(1)

    own = [F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")]
    if order:
        places = {f"place{i}": column for i, column in enumerate(order)}
        placed = docs.select(*own, *(column.alias(name) for name, column in places.items()))
        in_order = placed.repartitionByRange(*places).sortWithinPartitions(*places).select("key", "text")
        return in_order.mapInArrow(first_round, PIECE_DDL).withColumnRenamed("key", key)
    rows = docs.select(*own)
    packed, _ = materialize(rows.mapInArrow(first_round, PIECE_DDL), "packing")
    left = packed.where(F.col("sequence_id").isNull())
    groups = left.count() // PIECES_PER_GROUP + 1
    again = left.repartition(groups, F.xxhash64("key", "piece")).mapInArrow(second_round, PIECE_DDL)
    return packed.where(F.col("sequence_id").isNotNull()).unionAll(again).withColumnRenamed("key", key)


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokeniser file; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every one of the ``documents`` stands, with a checksum of its ids."""
    packed = pack(read_table(spark, root, "documents"), tokenizer_definition())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
