"""Align the tokens that two tokenizers make of the same texts, and count linked pairs.

Byte offsets where tokens of both end cut a text into groups.  Two tokens are linked if their
bytes overlap.  How often a pair of ids is linked in the whole corpus tells which pairs stand
for each other, for example to carry embeddings or word lists from one vocabulary to another.

1. Texts are shuffled whole, so each distinct one is tokenised and aligned once, however many
   documents hold it; its pairs count as often as it occurs.
2. Texts are worked on in blocks.  A block lists its distinct pairs once, in order, and each
   of its texts refers to them by number, which keeps what is written small.
3. The blocks' pairs are added up over the corpus, looked up again for each block, and meet
   the block's texts there.  The measures then go back to all documents of each text.

Defined cases: null and empty texts have no tokens, nor have texts that one tokenizer changes,
whose joined tokens then differ from the text; strings that name special tokens are plain
text; repeated rows count each time; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lander.llm.tokens import Encoder
from lander.session import materialize
from lander.sources.tables import read_table

#: Characters aligned at once, and linked pairs in a block of texts.
AT_ONCE = 1_000_000
BLOCK_LINKS = 3_000_000
SPACE = "▁"
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(SPACE, " ").encode("utf-8", "surrogatepass")


class _Vocabulary:
    """The bytes of each id, their lengths, and its number as text before each separator."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.names = np.array([f"{i}{end}".encode() for end in (",", last) for i in range(len(tokens))], object)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class Aligner:
    """Both tokenizers, from a byte-level BPE definition (A) and a piece model (B)."""

    def __init__(self, definition: str, pieces: bytes):
        self.encoder = Encoder(definition)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a = _Vocabulary(self.encoder.token_bytes(), "|")
        self.b = _Vocabulary([_piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())], ";")

    def align(self, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
        """Measures of each text, and all links as ``A id * size of B + B id``, text by text."""
        found = pd.DataFrame(0, range(len(texts)), MEASURES, np.int64).assign(groups_sha256="")
        rows, a_ids, b_ids = [], [], []
        for k, (text, b) in enumerate(zip(texts, self.pieces.encode(texts, num_threads=1))):
            a = self.encoder.plain_ids(" " + text)
            spelled = (" " + text).encode("utf-8", "surrogatepass")
            if text and self.a.spells(a, spelled) and self.b.spells(b, spelled):
                rows.append(k)
                a_ids.append(a)
                b_ids.append(b)
        if not rows:
            return found, np.zeros(0, np.int64)
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
        # All texts stand one after the other, so their offsets never meet.
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        text_ends = a_ends[np.cumsum(n_a) - 1]
        ends = np.concatenate([a_ends, b_ends])
        ends.sort(kind="stable")
        twice = ends[1:] == ends[:-1]
        groups = ends[1:][twice]
        # Between two neighbouring ends of either side lies one pair of overlapping tokens.
        cuts = ends[np.append(True, ~twice)]
        links = a[np.searchsorted(a_ends, cuts)] * len(self.b.tokens) + b[np.searchsorted(b_ends, cuts)]
        counts = [np.diff(np.searchsorted(x, text_ends, "right"), prepend=0) for x in (groups, cuts)]
        found.loc[rows, MEASURES] = np.column_stack([n_a, n_b, *counts])
        found.loc[rows, "groups_sha256"] = self._digests(a, b, a_ends, b_ends, groups, np.cumsum(n_a + n_b))
        return found, links

    def _digests(self, a, b, a_ends, b_ends, groups, text_ends) -> list[str]:
        """Per text, the digest of its groups written as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        b_before = np.append(0, np.searchsorted(b_ends, groups, "right"))
        a_upto = np.searchsorted(a_ends, groups, "right")
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + b_before[a_group]] = self.a.names[a + len(self.a.tokens) * (groups[a_group] == a_ends)]
        names[np.arange(len(b)) + a_upto[b_group]] = self.b.names[b + len(self.b.tokens) * (groups[b_group] == b_ends)]
        names = names.tolist()
        return [
            hashlib.sha256(b"".join(names[start:end])[:-1]).hexdigest() for start, end in zip([0, *text_ends], text_ends)
        ]


def _packed(values: np.ndarray) -> bytes:
    """Small numbers as four rows of bytes, of which compression leaves little."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _block_rows(number: int, parts: list[tuple[pd.DataFrame, np.ndarray]]) -> pd.DataFrame:
    """A block's texts with their pairs by number; its first row lists the pairs with their counts."""
    texts = pd.concat([found for found, _ in parts], ignore_index=True)
    pairs, places = np.unique(np.concatenate([links for _, links in parts]), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), texts.n_links)
    own, times = np.unique(owner * max(1, len(pairs)) + places, return_counts=True)
    owner, places = np.divmod(own, max(1, len(pairs)))
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    weights = np.bincount(places, times * texts.copies.to_numpy()[owner], len(pairs)).astype(np.int64)
    spans = list(zip(starts, starts[1:]))
    return texts.drop(columns="copies").assign(
        block=number,
        places=[_packed(np.diff(places[s:e], prepend=0)) for s, e in spans],
        times=[_packed(times[s:e]) for s, e in spans],
        pairs=[pairs, *[None] * (len(texts) - 1)],
        weights=[weights, *[None] * (len(texts) - 1)],
    )


_TEXT_ROW = (
    "key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "block long, places binary, times binary, pairs array<long>, weights array<long>"
)


def _aligned(texts: DataFrame, definition: str, pieces: bytes) -> DataFrame:
    """Every distinct text (key, text, copies) aligned, in blocks."""
    columns = [c.split()[0] for c in _TEXT_ROW.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, number = Aligner(definition, pieces), TaskContext.get().partitionId() << 32
        parts, size = [], 0
        for batch in batches:
            slices = (batch.text.str.len() + 100).cumsum() // AT_ONCE
            for _, some in batch.groupby(slices, sort=False):
                found, links = aligner.align(some.text.tolist())
                parts.append((found.assign(key=some.key.to_numpy(), copies=some.copies.to_numpy()), links))
                size += len(links)
                if size >= BLOCK_LINKS:
                    yield _block_rows(number, parts)[columns]
                    parts, size, number = [], 0, number + 1
        if parts:
            yield _block_rows(number, parts)[columns]

    return texts.mapInPandas(run, _TEXT_ROW)


def pair_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """(pair, a_id, b_id, n, best): how often each pair of ids is linked; is it its B id's highest?"""
    listed = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "weights")).alias("p"))
    counts = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.weights").alias("n"))
    counts = counts.withColumns({"a_id": F.floor(F.col("pair") / n_b), "b_id": F.col("pair") % n_b})
    highest = F.max("n").over(Window.partitionBy("b_id"))
    return counts.select("pair", "a_id", "b_id", "n", (F.col("n") == highest).alias("best"))


def aligned_texts(docs: DataFrame, definition: str, pieces: bytes, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Measures of every row of ``docs`` by doc_id, and the corpus's pair counts."""
    own = docs.select("doc_id", F.col(text).alias("text"))
    distinct = own.where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    aligned, _ = materialize(_aligned(distinct.select(key, "text", "copies"), definition, pieces), "aligned-texts")
    n_b = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    counts, _ = materialize(pair_counts(aligned, n_b), "pair-counts")
    listed = aligned.where("pairs IS NOT NULL").select(
        F.col("block").alias("listed_in"), F.posexplode("pairs").alias("place", "pair")
    )
    known = listed.join(counts.select("pair", "n", "best"), "pair").select("listed_in", "place", "n", "best")

    def measure(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        n, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        n[pairs.place], best[pairs.place] = pairs.n, pairs.best
        sums = []
        for places, times in zip(texts.places, texts.times):
            at, times = np.cumsum(_unpacked(places)), _unpacked(times)
            sums.append((int(times @ best[at]), int(times @ n[at])))
        return texts[["key"]].assign(n_best=[s[0] for s in sums], count_sum=[s[1] for s in sums])

    sums = (
        aligned.where("n_links > 0").select("block", "key", "places", "times").groupBy("block")
        .cogroup(known.groupBy("listed_in"))
        .applyInPandas(measure, "key binary, n_best long, count_sum long")
    )
    measured = aligned.select("key", *MEASURES, "groups_sha256").join(sums, "key", "left")
    numbers = [*MEASURES, "n_best", "count_sum"]
    whole = own.select("doc_id", key).join(measured, "key", "left")
    found = whole.select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
    return found, counts


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every one of the ``documents``.

    ``tokenizers`` is the folder with the vocabulary files, by default ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        found, _ = aligned_texts(read_table(spark, root, "documents"), a.read(), b.read())
    return found
