"""Toxicity scores by a small convolutional text classifier.

A word's embedding is the sum of hashed embeddings of itself and of its first letters, so
that inflected and compounded forms share what their stem has learned; filters over one, two and three neighbouring
words look for a telling passage anywhere in the text (max pooling), and a logistic layer
weighs what they found.  The network is trained in numpy on a bounded sample of labelled
rows, then every whole text is scored inside Spark tasks.  Scores are shifted so that 0.5
is the best cut for the language that the text's own function words suggest.

Defined cases: null and empty texts score like a text without words; labels that are
null, or name no document, are ignored; with fewer than two kinds of labels to learn from
every score is 0; repeated rows are scored one by one; columns named ``score`` or
``predicted`` are replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.sources.tables import read_table

ROWS_PER_CLASS = 3000
FOLDS = 5
BUCKETS = 1 << 15
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Words count if so many of the sampled texts hold them, and at least so large a share.
LEAST_DOCS = 5
LEAST_SHARE = 0.01
#: A language's own cut weighs as much as that of all at so many checked rows.
EVEN_ROWS = 50
START = 1e-4
EPOCHS = 8
CHUNK_WORDS = 1 << 17
CACHED_WORDS = 300_000
STEMS = (4, 6, 8)
RARE, PAD = 0, 1

# Frequent function words that tell the languages apart.
LANGUAGE_WORDS = {
    "en": "the of and to is it for with that was".split(),
    "de": "der die und das von ein ist nicht mit auf".split(),
    "fr": "le les des et une du est dans pour avec".split(),
    "es": "el los las y una por con del como para".split(),
}


class WordIds(dict):
    """Buckets of each word and its stems, remembered by word.

    Words are compared in lower case without the punctuation around them.
    """

    def __init__(self):
        self.rows = np.zeros((1024, 1 + len(STEMS)), np.int32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        bare = word.strip(".,;:!?\"'()[]{}#*$%&|<>").lower()
        for i, piece in enumerate([bare, *("^" + bare[:n] if len(bare) >= n else "" for n in STEMS)]):
            code = zlib.crc32(piece.encode("utf-8", "surrogatepass"))
            self.rows[row, i] = 2 + code % (BUCKETS - 2) if piece else RARE
        return row

    def of(self, text: str | None) -> np.ndarray:
        """Shape (words, 1 + stems)."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = (text or "").split()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[at]


def _language_table() -> np.ndarray:
    table, ids = np.full(BUCKETS, -1, np.int8), WordIds()
    for i, words in enumerate(LANGUAGE_WORDS.values()):
        table[ids.of(" ".join(words))[:, 0]] = i
    return table


def language(ids: np.ndarray, table: np.ndarray) -> int:
    """Position of the likeliest language; the last number stands for none."""
    found = np.bincount(table[ids[:, 0]] + 1, minlength=len(LANGUAGE_WORDS) + 1)[1:]
    return int(found.argmax()) if found.any() else len(LANGUAGE_WORDS)


class Network:
    """Hashed embeddings, filters of several widths with max pooling, a logistic output."""

    def __init__(self, known: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.known = known
        self.shift = np.zeros(len(LANGUAGE_WORDS) + 1)
        self.p = {"words": normal(0.02, BUCKETS, DIMENSIONS), "out": normal(0.3, len(WIDTHS) * FILTERS), "bias": np.zeros(1, np.float32)}
        for w in WIDTHS:
            self.p[f"filter{w}"] = normal(0.3, w, DIMENSIONS, FILTERS)
            self.p[f"bias{w}"] = np.zeros(FILTERS, np.float32)
        self.seen = {k: np.full_like(v, START) for k, v in self.p.items()}

    def projected(self) -> np.ndarray:
        """Each bucket's part in each filter: (bucket, filter by width and place within it)."""
        return np.concatenate([self.p["words"] @ self.p[f"filter{w}"][k] for w in WIDTHS for k in range(w)], axis=1)

    def pooled(self, docs: list[np.ndarray], parts: np.ndarray, where: bool = False):
        """Largest response of every filter in every text; with ``where``, its word position too."""
        best = np.full((len(docs), len(WIDTHS) * FILTERS), -np.inf, np.float32)
        at = np.zeros(best.shape, np.int64)
        for i, words in enumerate(docs):
            for start in range(0, max(len(words), 1), CHUNK_WORDS):
                ids = self.padded(words[start : start + CHUNK_WORDS + max(WIDTHS) - 1])
                n = max(1, min(len(words) - start, CHUNK_WORDS))
                each = sum(parts[piece] for piece in ids.T)
                column = 0
                for j, w in enumerate(WIDTHS):
                    response = np.zeros((n, FILTERS), np.float32)
                    for k in range(w):
                        response += each[k : k + n, column : column + FILTERS]
                        column += FILTERS
                    own = slice(j * FILTERS, (j + 1) * FILTERS)
                    if where:
                        at[i, own] = response.argmax(0) + start
                    best[i, own] = np.maximum(best[i, own], response.max(0))
        return (best, at) if where else best

    def padded(self, ids: np.ndarray) -> np.ndarray:
        """Buckets that few texts have count as one; the end is marked for every width."""
        return np.concatenate([np.where(self.known[ids], ids, RARE), np.full((max(WIDTHS), ids.shape[1]), PAD)])

    def logits(self, docs: list[np.ndarray], parts: np.ndarray) -> np.ndarray:
        bias = np.concatenate([self.p[f"bias{w}"] for w in WIDTHS])
        return np.maximum(self.pooled(docs, parts) + bias, 0) @ self.p["out"] + self.p["bias"][0]

    def learn(self, docs: list[np.ndarray], toxic: np.ndarray, rate: float = 0.05) -> None:
        """One gradient step on a batch; only the pooled positions pass a gradient on."""
        best, at = self.pooled(docs, self.projected(), where=True)
        bias = np.concatenate([self.p[f"bias{w}"] for w in WIDTHS])
        hidden = np.maximum(best + bias, 0)
        error = (1 / (1 + np.exp(-(hidden @ self.p["out"] + self.p["bias"][0]))) - toxic) / len(docs)
        grads = {k: 1e-5 * v for k, v in self.p.items() if k != "words"}
        grads["words"] = np.zeros_like(self.p["words"])
        grads["out"] += error @ hidden
        grads["bias"] += error.sum()
        back = error[:, None] * self.p["out"] * (hidden > 0)
        padded = [self.padded(d) for d in docs]
        for j, w in enumerate(WIDTHS):
            own = slice(j * FILTERS, (j + 1) * FILTERS)
            grads[f"bias{w}"] += back[:, own].sum(0)
            for k in range(w):
                ids = np.array([d[p + k] for d, p in zip(padded, at[:, own])])
                grads[f"filter{w}"][k] += np.einsum("nf,nfd->df", back[:, own], self.p["words"][ids].sum(2))
                passed = back[:, own, None] * self.p[f"filter{w}"][k].T[None]
                np.add.at(grads["words"], ids, passed[:, :, None])
        for k, g in grads.items():
            self.seen[k] += g * g
            self.p[k] -= rate * g / np.sqrt(self.seen[k])


def train(docs: list[np.ndarray], toxic: np.ndarray) -> Network:
    """Fit on four fifths of the rows, and set each language's cut on the rest."""
    table = _language_table()
    check = np.arange(len(docs)) % 5 == 0
    counts = np.zeros(BUCKETS, np.int32)
    for d in docs:
        counts[np.unique(d)] += 1
    net, rng = Network(counts >= max(LEAST_DOCS, LEAST_SHARE * len(docs))), np.random.default_rng(11)
    fit = np.flatnonzero(~check)
    for _ in range(EPOCHS):
        rng.shuffle(fit)
        for batch in np.array_split(fit, max(1, len(fit) // 64)):
            net.learn([docs[i] for i in batch], toxic[batch])
    rest = np.flatnonzero(check)
    logits, langs = net.logits([docs[i] for i in rest], net.projected()), np.array([language(docs[i], table) for i in rest])
    common = best_cut(logits, toxic[rest], 0.0)
    for lang in range(len(net.shift)):
        own = langs == lang
        # The fewer checked rows a language has, the more it leans on the cut of all.
        weight = own.sum() / (own.sum() + EVEN_ROWS)
        net.shift[lang] = weight * best_cut(logits[own], toxic[rest][own], common) + (1 - weight) * common
    return net


def best_cut(logits: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The cut with the best balanced accuracy, in the middle of its gap."""
    if not toxic.any() or toxic.all():
        return default
    order = np.argsort(logits)
    x, y = logits[order], toxic[order]
    right = (np.append(0, np.cumsum(1 - y)) / (1 - y).sum()) + 1 - np.append(0, np.cumsum(y)) / y.sum()
    at = int(right[1:-1].argmax()) + 1 if len(x) > 1 else 0
    return float((x[at - 1] + x[at]) / 2)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Word ids and labels of at most ``ROWS_PER_CLASS`` texts of each class, chosen by hash."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = None
    for toxic in (0, 1):
        own = usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(ROWS_PER_CLASS)
        chosen = own if chosen is None else chosen.unionAll(own)

    def to_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds()
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "toxic": b.toxic, "ids": [ids.of(t).tobytes() for t in b.text]})

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(to_ids, "doc_id long, toxic int, ids binary")
        .toPandas()
        .sort_values(["doc_id", "ids"])
    )
    return [np.frombuffer(b, np.int32).reshape(-1, 1 + len(STEMS)) for b in rows.ids], rows.toxic.to_numpy(np.float32)


def score(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on)."""
    if net is None:
        scored = docs.withColumn("score", F.lit(0.0))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(net)

        @F.pandas_udf("double")
        def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            net, ids, table = shared.value, WordIds(), _language_table()
            parts = net.projected()
            for texts in batches:
                out = np.zeros(len(texts))
                for i, text in enumerate(texts):
                    words = ids.of(text)
                    out[i] = net.logits([words], parts)[0] - net.shift[language(words, table)]
                yield pd.Series(1 / (1 + np.exp(-np.clip(out, -60, 60))))

        scored = docs.withColumn("score", toxic("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``; a fifth of the ids, by hash, never teach the network."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    words, toxic = labelled_sample(docs, read_table(spark, root, "labels").where(~held_out))
    net = train(words, toxic) if 0 < toxic.sum() < len(toxic) else None
    return score(docs, net).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
