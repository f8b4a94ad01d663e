"""Near-duplicate classes: an exact join of documents on the Jaccard index of word n-grams.

Candidate pairs come from a prefix filter: with a common order of all n-grams, rarest
first, two sets that overlap by 80 % share one of their first few.  Pairs whose sizes and
positions bound the overlap too low are discarded, the others are counted exactly on their
whole texts.

The documents that share such an n-gram form a block, and not all its pairs are compared.
First all of it is compared with its member nearest to the front; documents linked that
way are in one class already, so the second join takes only pairs of different classes.  Every link between classes is
found; links within one add nothing.

Defined cases: texts with equal sets form one class at once; null, empty and blank texts
have no n-grams and link with nothing; a text of fewer words than n is one n-gram; rows
that share an id count as one document; rows without an id get no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lander.ml.components import components
from lander.session import materialize
from lander.sources.tables import read_table

WORDS = 5
PERCENT = 80
CACHED_WORDS = 300_000
#: Size of the hashed table of n-gram frequencies that orders the n-grams.
BUCKETS = 1 << 18
PART = 1 << 12


class NGrams(dict):
    """Hashes of words, remembered, and the distinct n-grams of whole texts."""

    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes of the distinct n-grams; A-Z count as lower case."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(WORDS, len(words))
        grams = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(grams)]
        return np.unique(grams ^ (grams >> np.uint64(32)))


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How many n-grams of all documents fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, total = NGrams(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = np.concatenate([grams.of(text) for text in batch.text[start : start + 500]])
                total += np.bincount((some % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        yield pd.DataFrame({"part": range(BUCKETS // PART), "counts": [p.tobytes() for p in np.split(total, BUCKETS // PART)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.part, batch.counts):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    schema = "part int, counts binary"
    parts = docs.select("text").mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).toPandas()
    total = np.zeros((BUCKETS // PART, PART), np.int64)
    for part, counts in zip(parts.part, parts.counts):
        total[part] = np.frombuffer(counts, np.int64)
    return total.ravel()


def _sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n, same, front): set size, a digest of the set, and its first n-grams in order."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, frequency = NGrams(), shared.value
        for batch in batches:
            sizes, digests, fronts = [], [], []
            for text in batch.text:
                own = grams.of(text)
                least = -(-PERCENT * len(own) // 100)
                order = np.lexsort((own, frequency[(own % np.uint64(BUCKETS)).astype(np.int64)]))
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                fronts.append(own[order[: len(own) - least + 1]].view(np.int64) if len(own) else [])
            yield pd.DataFrame({"doc_id": batch.doc_id, "n": sizes, "same": digests, "front": fronts})

    return docs.mapInPandas(run, "doc_id long, n long, same binary, front array<long>")


def _can_link(n: Column, at: Column, m: Column, other_at: Column) -> Column:
    """Whether sets of ``n`` and ``m`` that first meet at these positions can overlap enough."""
    return F.least(n - at, m - other_at) * (100 + PERCENT) >= PERCENT * (n + m)


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts' sets have a Jaccard index of at least 80 %."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, last, left = NGrams(), None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for a, b in zip(batch.left, batch.right):
                if a != last:
                    last, left = a, grams.of(a)
                right = grams.of(b)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(both > 0 and 100 * both >= PERCENT * (len(left) + len(right) - both))
            yield batch.loc[keep, ["a", "b"]]

    texts = docs.select("doc_id", "text")
    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
        .select("a", "b", "left", "right")
        .mapInPandas(run, "a long, b long")
    )


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets, _ = materialize(_sets(docs), "ngram-sets")
    usable = sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    copies = usable.groupBy("same").agg(F.min("doc_id").alias("first"))
    own = usable.join(copies, "same").select("doc_id", "first", "n", "front")
    entries = own.where(F.col("doc_id") == F.col("first")).select("doc_id", "n", F.posexplode("front").alias("at", "gram"))
    block = Window.partitionBy("gram")
    shared, _ = materialize(
        entries.withColumns(
            {
                "lead": F.first(F.struct("doc_id", "n", "at")).over(block.orderBy("at", "n", "doc_id")),
                "size": F.count("*").over(block),
            }
        ).where(F.col("size") > 1),
        "ngram-blocks",
    )
    lead = F.col("lead")
    with_lead, _ = materialize(
        shared.where((F.col("doc_id") != lead["doc_id"]) & _can_link(F.col("n"), F.col("at"), lead["n"], lead["at"]))
        .select(lead["doc_id"].alias("a"), F.col("doc_id").alias("b"))
        .distinct(),
        "ngram-pairs",
    )
    links, _ = materialize(_linked(with_lead, docs), "ngram-links")
    classes = components(links)
    placed = (
        shared.where(F.col("size") > 2)
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("gram", "doc_id", "n", "at", F.coalesce("component", "doc_id").alias("class"))
    )
    # Blocks that lie in one class have nothing left to find.
    mixed = placed.groupBy("gram").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    placed, _ = materialize(placed.join(mixed.select("gram"), "gram"), "ngram-mixed")
    x, y = placed.alias("x"), placed.alias("y")
    between, _ = materialize(
        x.join(
            y,
            (F.col("x.gram") == F.col("y.gram"))
            & (F.col("x.class") < F.col("y.class"))
            & _can_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at")),
        )
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
        .join(with_lead.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"),
        "ngram-pairs",
    )
    same = own.where(F.col("doc_id") != F.col("first")).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    found = components(links.unionAll(_linked(between, docs)).unionAll(same)).withColumnRenamed("node", "doc_id")
    return sets.join(found, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the least id.

    Of several rows with that id, one stays.
    """
    others = near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 AND doc_id IS NOT NULL").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Set size and near-duplicate class of every one of the ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))
