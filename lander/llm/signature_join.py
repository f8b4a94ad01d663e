"""Near-duplicate classes by a multi-index Hamming join of b-bit MinHash signatures.

A signature keeps ``BITS`` bits of each of ``HASHES`` minima over a document's distinct word
n-grams.  Two sets that overlap by 80 % differ in more than ``DISTANCE`` of these symbols less
than once in a million pairs.  By the pigeonhole principle, signatures within that distance
have a chunk of ``CHUNK`` symbols with at most one error.  So each chunk is looked up with each
of its symbols left out, and no pair within the distance is missed.

Documents that share such a key form a block.  Blocks with the same lead form a group, so a
document can be in several.  The pairs of a group are not all compared:

1. A lead is a document that meets many others, as the original of many copies does.
   Each document is compared with it, and what links falls into one class.
2. The others are told apart by where they differ from the lead.  Two sets that overlap enough
   have most of these differences in common, or both link with the lead.  So documents of
   different classes meet by their rarest differences, and the places where they meet bound
   their overlap.  Copies that were edited in other places don't meet.
3. Those that meet are first compared with the one of them nearest to the lead.  Only what still
   lies in different classes is compared after it.  Every link between classes is found; links
   within one add nothing.

Pairs within the distance are confirmed on the n-gram sets of their whole texts, which follow
from the lead's set and the differences from it.

Defined cases: texts with equal sets form one class at once; null, empty and blank texts have
no n-grams and link with nothing; a text of fewer words than n is one n-gram; rows that share
an id count as one document; rows without an id get no component; extra columns are ignored.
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

WORDS = 4
PERCENT = 80
BITS = 16
HASHES = 64
DISTANCE = 30
CHUNK = 4
#: N-grams hashed at once, which bounds the memory of a long text.
AT_ONCE = 4096
CACHED_WORDS = 300_000
FACTORS = np.random.default_rng(20).integers(1 << 62, 1 << 63, HASHES, np.uint64)[:, None] | np.uint64(1)


class Shingles(dict):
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
            grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(grams)]
        return np.unique(grams ^ (grams >> np.uint64(32)))


def signature(grams: np.ndarray) -> np.ndarray:
    """The low bits of the least value of each hash function over the set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), AT_ONCE):
        np.minimum(least, (FACTORS * grams[start : start + AT_ONCE]).min(axis=1), out=least)
    # A small minimum of a product has small high bits only; its low bits are mixed once more.
    least = (least ^ (least >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (least >> np.uint64(64 - BITS)).astype(np.uint64)


def keys(signatures: np.ndarray) -> np.ndarray:
    """Per signature, a key for each chunk and symbol left out of it: which, and the others."""
    chunks = signatures.reshape(len(signatures), HASHES // CHUNK, CHUNK)
    out = []
    for k in range(CHUNK):
        key = np.arange(HASHES // CHUNK, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(k)
        for j in range(CHUNK):
            if j != k:
                key = (key << np.uint64(BITS)) | chunks[:, :, j]
        out.append(key)
    return np.concatenate(out, axis=1).view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """(doc_id, n, same, keys): set size, a digest of the set, and the keys of its signature."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for batch in batches:
            for start in range(0, len(batch), 2000):
                some = batch.iloc[start : start + 2000]
                sizes, digests, signatures = [], [], []
                for text in some.text:
                    own = shingles.of(text)
                    sizes.append(len(own))
                    digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                    signatures.append(signature(own))
                yield pd.DataFrame({"doc_id": some.doc_id, "n": sizes, "same": digests, "keys": list(keys(np.array(signatures)))})

    return docs.mapInPandas(run, "doc_id long, n long, same binary, keys array<long>")


def _close(pairs: DataFrame) -> DataFrame:
    """The pairs whose signatures differ in few enough symbols."""
    differ = F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x != y), lambda differs: differs)
    return pairs.where(F.size(differ) <= DISTANCE)


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' sets have a Jaccard index of at least ``percent``.

    An n-gram is in one set alone if it is in one alone of their differences from the same lead.
    """
    both = F.size(F.array_intersect("apart_a", "apart_b"))
    apart = (F.size("apart_a") + F.size("apart_b") - 2 * both).cast("long")
    return pairs.where(_few(apart, F.col("n_a") + F.col("n_b"), percent)).select("a", "b").distinct()


def _few(apart: Column | int, sizes: Column | int, percent: int = PERCENT) -> Column | bool:
    """Whether sets of these sizes together overlap enough, with so many n-grams in one alone."""
    return (100 + percent) * apart <= (100 - percent) * sizes


def _differences(texts: DataFrame, leads: DataFrame) -> DataFrame:
    """(doc_id, n, signature, lead, linked, apart, row): the n-grams that only a document or only its lead has.

    ``row`` tells rows that share an id apart.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, last, first = Shingles(), None, np.zeros(0, np.uint64)
        for batch in batches:
            for start in range(0, len(batch), 200):
                some = batch.iloc[start : start + 200]
                sizes, signatures, linked, apart = [], [], [], []
                for lead, x, y in zip(some.lead, some.x, some.text):
                    if lead != last:
                        last, first = lead, shingles.of(x)
                    own = shingles.of(y)
                    apart.append(np.setxor1d(first, own, assume_unique=True).view(np.int64))
                    sizes.append(len(own))
                    signatures.append(signature(own).astype(np.int32))
                    linked.append(len(own) > 0 and _few(len(apart[-1]), len(first) + len(own)))
                yield pd.DataFrame(
                    {"doc_id": some.doc_id, "n": sizes, "signature": signatures, "lead": some.lead, "linked": linked, "apart": apart}
                )

    # Of several rows with the lead's id one serves for all.
    first = texts.join(leads.select(F.col("lead").alias("doc_id")).distinct(), "doc_id", "left_semi")
    first = first.groupBy(F.col("doc_id").alias("lead")).agg(F.min("text").alias("x"))
    return (
        texts.join(leads, "doc_id").join(first, "lead").select("doc_id", "text", "lead", "x")
        .mapInPandas(run, "doc_id long, n long, signature array<int>, lead long, linked boolean, apart array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )


def _fronts(differences: DataFrame) -> DataFrame:
    """(lead, gram, doc_id, class, n, m, at): the rarest differences of documents, by place.

    ``m`` is the number of all differences.  Groups that lie in one class are left out.
    """
    mixed = differences.where(~F.col("linked")).select("lead").distinct()
    left = differences.join(mixed, "lead", "left_semi")
    grams = left.select(
        "lead", "doc_id", "row", "n", F.size("apart").cast("long").alias("m"),
        F.when(F.col("linked"), F.col("lead")).otherwise(F.col("doc_id")).alias("class"), F.explode("apart").alias("gram"),
    )
    rarity = grams.groupBy("lead", "gram").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
    own = Window.partitionBy("row")
    # Differences of one document alone come first in the order and meet nothing.
    alone = F.col("m") - F.count(F.lit(1)).over(own)
    return (
        grams.join(rarity, ["lead", "gram"])
        .withColumn("at", F.row_number().over(own.orderBy("spread", "gram")) - 1 + alone)
        # More of them in front can't all be missing from a set that overlaps enough.
        .where(PERCENT * F.col("at") <= (100 - PERCENT) * F.col("n"))
        .select("lead", "gram", "doc_id", "class", "n", "m", "at")
    )


def _can_link(x: str, y: str) -> Column:
    """Whether documents of different classes that first meet at these places can overlap enough."""
    n, m, at = ((F.col(f"{x}.{c}"), F.col(f"{y}.{c}")) for c in ("n", "m", "at"))
    apart = m[0] + m[1] - 2 * F.least(m[0] - at[0], m[1] - at[1])
    return (F.col(f"{x}.class") != F.col(f"{y}.class")) & (F.col(f"{x}.doc_id") != F.col(f"{y}.doc_id")) & _few(apart, n[0] + n[1])


def _pairs(met: DataFrame, x: str, y: str) -> DataFrame:
    """The pairs (lead, a, b) of documents that differ from one lead, the lesser id first."""
    one, other = F.col(f"{x}.doc_id"), F.col(f"{y}.doc_id")
    return met.select(F.col(f"{x}.lead"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed, _ = materialize(_signed(docs), "signatures")
    usable = signed.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    # Of equal sets only the keys of one move, so a large group of copies stays where it is.
    one = usable.groupBy("same").agg(F.min(F.struct("doc_id", "keys")).alias("one"))
    entries = one.select("one.doc_id", F.explode("one.keys").alias("key"))
    copies = usable.groupBy("same").agg(F.min("doc_id").alias("a"))
    same = usable.select("same", F.col("doc_id").alias("b")).join(copies, "same").where("a != b").select("a", "b")
    # Counting before joining lets a key that very many documents share shrink on the way.
    crowded = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("least")).where("size > 1")
    blocks, _ = materialize(
        entries.join(crowded, "key").groupBy("doc_id", "least").agg(F.sum("size").alias("company")), "signature-blocks"
    )

    # Copies of one text differ less from it than from each other, so it meets most of them.
    company = blocks.groupBy("doc_id").agg(F.sum("company").alias("company"))
    most = blocks.select("doc_id", "least").join(company, "doc_id").groupBy("least").agg(F.max(F.struct("company", "doc_id")).alias("lead"))
    first = blocks.join(most, "least").select("doc_id", "lead")
    # A lead that itself has a better one passes its documents on to that.
    better = first.groupBy(F.col("doc_id").alias("id")).agg(F.max("lead")["doc_id"].alias("better"))
    leads, _ = materialize(
        first.join(better, F.col("lead")["doc_id"] == F.col("id")).select("doc_id", F.col("better").alias("lead")).distinct(),
        "signature-leads",
    )
    # All texts move once, after it only those of groups.  The ids may be too many to send to every task.
    texts, _ = materialize(docs.join(leads.select("doc_id").hint("merge"), "doc_id", "left_semi"), "texts-of-groups")

    differences, _ = materialize(_differences(texts, leads).where("n > 0"), "differences")

    def links_of(pairs: DataFrame) -> DataFrame:
        for c in "ab":
            own = [F.col("doc_id").alias(c), "lead", *(F.col(x).alias(f"{x}_{c}") for x in ("n", "signature", "apart"))]
            pairs = pairs.join(differences.select(own), [c, "lead"])
        return materialize(_confirmed(_close(pairs), PERCENT), "signature-links")[0]

    lead_links = differences.where("linked").select(F.col("lead").alias("a"), F.col("doc_id").alias("b"))
    fronts, _ = materialize(_fronts(differences), "rarest-differences")
    place = ["lead", "gram"]
    nearest = fronts.groupBy(place).agg(F.min(F.struct("m", "doc_id", "n", "at", "class")).alias("y"))
    with_nearest, _ = materialize(_pairs(fronts.alias("x").join(nearest, place).where(_can_link("x", "y")), "x", "y"), "pairs-nearest")
    near_links = links_of(with_nearest)

    # Classes that these links join, by the classes before.
    classes = fronts.select("doc_id", "class").distinct()
    joined = components(
        near_links.join(classes.toDF("a", "x"), "a").join(classes.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    placed = fronts.join(joined.toDF("class", "now"), "class", "left").withColumn("class", F.coalesce("now", "class"))
    mixed = placed.groupBy(place).agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    placed, _ = materialize(placed.join(mixed.select(place), place, "left_semi"), "differences-left")
    x, y = placed.alias("x"), placed.alias("y")
    met = x.join(
        y,
        (F.col("x.lead") == F.col("y.lead")) & (F.col("x.gram") == F.col("y.gram"))
        & (F.col("x.doc_id") < F.col("y.doc_id")) & _can_link("x", "y"),
    )
    rest = _pairs(met, "x", "y").join(with_nearest, ["lead", "a", "b"], "left_anti")
    found = components(lead_links.unionAll(near_links).unionAll(links_of(rest)).unionAll(same)).withColumnRenamed("node", "doc_id")
    return signed.join(found, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Set size and class of every one of the ``documents``, and whether it stands for its class."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
