"""Exact top-k search by integer inner product over an impact-ordered index.

Vectors are indexed in blocks.  A block's postings are cut into segments by the size of
their components, and a query reads the segments from the largest components down, adding
to every vector's score.  What the unread segments can still add is bounded by the length
of the rest of the query times that of the vector, so a query stops once no vector outside
its list of possible members can reach the k-th best score for sure; the possible members
are then scored exactly.

Queries and blocks meet in a grid of bounded cells, and every cell passes on k rows for
each query.

Defined cases: vectors that are null, or hold null, NaN or infinite components, take no
part; shorter vectors count as ending in zeros; a row never finds rows with its own id;
ties go to the smaller id; rows without an id take no part; extra columns are ignored.
Scores are 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lander.sources.tables import read_table

SCALE = 256
TOP = 5
QUERY_EVERY = 50
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
LEVELS = 4
AT_ONCE = 256
#: Sums of products below this are exact in double precision.
EXACT = float(1 << 53)


def quantised(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, v): components as ``floor(256 * x)``; unusable vectors are left out."""
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c.cast("double")))
    return vectors.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), x.alias("v")
    )


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, v in enumerate(rows):
        out[i, : len(v)] = v
    return out


class Block:
    """Vectors in order of their ids, with their postings by descending size."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        size = np.abs(self.vectors)
        # Each segment holds the components above a bound that the segments before left out.
        bounds = [float(size.max(initial=0)) / 2**level for level in range(1, LEVELS)] + [-1.0]
        self.segments, rest = [], self.vectors.astype(np.float64)
        for bound in bounds:
            own = np.where(np.abs(rest) > bound, rest, 0.0)
            rest = rest - own
            self.segments.append((own, np.sqrt((rest * rest).sum(1))))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query, vec_id, score) of the k best of each query in this block."""
        exact = np.abs(queries).max(initial=0).astype(float) * np.abs(self.vectors).max(initial=0) * queries.shape[1] < EXACT
        q = queries.astype(np.float64)
        length = np.sqrt((q * q).sum(1))
        open_rows = np.arange(len(q))
        scores = np.zeros((len(q), len(self.ids)))
        members: dict[int, np.ndarray] = {}
        for own, rest in self.segments:
            scores[open_rows] += q[open_rows] @ own.T
            # A little slack covers rounding in the bound.
            slack = length[open_rows, None] * rest[None] * (1 + 1e-9) + 1e-6 * (rest[None] > 0)
            same = query_ids[open_rows, None] == self.ids[None]
            sure = np.where(same, -np.inf, scores[open_rows] - slack)
            kth = np.partition(sure, -k, axis=1)[:, -k] if len(self.ids) > k else np.full(len(open_rows), -np.inf)
            possible = (scores[open_rows] + slack >= kth[:, None]) & ~same
            few = possible.sum(1) <= max(4 * k, len(self.ids) // 64) if rest.any() else np.ones(len(open_rows), bool)
            for i in np.flatnonzero(few):
                members[open_rows[i]] = np.flatnonzero(possible[i])
            open_rows = open_rows[~few]
            if not len(open_rows):
                break
        for i, found in members.items():
            each = self.vectors[found] @ queries[i] if not exact else (self.vectors[found].astype(float) @ q[i]).astype(np.int64)
            for j in np.argsort(-each, kind="stable")[:k]:
                yield i, int(self.ids[found[j]]), int(each[j])


def search(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best rows of ``vectors`` for every query.

    Both are tables of ``vec_id`` and whole-number arrays ``v``.
    """
    # Blocks are dealt by hash, so that their sizes stay near the aim and no row is special.
    n_queries = queries.count() // BLOCK_QUERIES + 1
    n_blocks = vectors.count() // BLOCK_VECTORS + 1
    sides = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).alias("cell"), F.lit(True).alias("asks"), "vec_id", "v",
    ).unionAll(
        vectors.select(
            F.pmod(F.xxhash64("vec_id", "v"), F.lit(n_blocks)).cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long"))).alias("cell"),
            F.lit(False).alias("asks"), "vec_id", "v",
        )
    )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        out, asks = [], rows.asks.to_numpy(bool)
        width = max(map(len, rows.v), default=0)
        if asks.any() and not asks.all():
            index = Block(rows.vec_id[~asks].to_numpy(), _matrix(rows.v[~asks], width))
            ids, asked = rows.vec_id[asks].to_numpy(), _matrix(rows.v[asks], width)
            for start in range(0, len(ids), AT_ONCE):
                some = ids[start : start + AT_ONCE]
                out += [(some[i], v, s) for i, v, s in index.search(some, asked[start : start + AT_ONCE], k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = sides.groupBy("block", "cell").applyInPandas(meet, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth id among all ``embeddings``."""
    vectors = quantised(read_table(spark, root, "embeddings"))
    return search(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
