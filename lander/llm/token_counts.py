"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces that end at each character; a
Viterbi pass carries only the best score up to each character and how many tokens that
path has.  Ties go the way of unigram tokenizers: candidates are tried by their start,
and a later one must score strictly higher.  Characters outside the vocabulary count one
token for each of their UTF-8 bytes where the vocabulary has byte pieces, else one token
for each run of them.

No piece continues past the blank that begins a new word, so words are counted one by one
and their counts remembered while a task runs.

Defined cases: null and empty texts have no tokens; whole texts are counted, however long;
repeated rows are counted each; a column named ``n_tokens`` is replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.sources.tables import read_table

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000
# A word with the blanks before it; what stands before the first blank is one as well.
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


@dataclass
class Vocabulary:
    """Pieces with their scores; ``bytes_known`` if unknown characters become bytes."""

    scores: dict[str, float]
    bytes_known: bool = True
    unknown: float = field(init=False)
    _automaton: ahocorasick.Automaton | None = field(default=None, init=False, repr=False)

    def __post_init__(self) -> None:
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    @classmethod
    def from_model(cls, model: bytes) -> Vocabulary:
        """The ordinary pieces of a sentencepiece model, with the scores it gives them."""
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(p.get_piece_size())
                 if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        return cls({p.id_to_piece(i): p.get_score(i) for i in plain}, any(map(p.is_byte, range(p.get_piece_size()))))

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for piece, score in self.scores.items():
                self._automaton.add_word(piece, (len(piece), score))
            self._automaton.make_automaton()
        return self._automaton

    def count(self, word: str) -> int:
        """Number of tokens on the best path through ``word``."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, found in self.automaton.iter(word):
            ending[end].append(found)
        score, count, open_run = [0.0], [0], [False]
        for i, found in enumerate(ending):
            best = n = None
            # Longest first is earliest start first.
            for length, piece_score in sorted(found, reverse=True):
                total = score[i + 1 - length] + piece_score
                if best is None or total > best:
                    best, n, run = total, count[i + 1 - length] + 1, False
            if word[i] not in self.scores:
                total = score[i] + self.unknown
                if best is None or total > best:
                    size = len(word[i].encode("utf-8", "surrogatepass")) if self.bytes_known else int(not open_run[i])
                    best, n, run = total, count[i] + size, True
            score.append(best)
            count.append(n)
            open_run.append(run)
        return count[-1]


class WordCounts(dict):
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        n = self[word] = self.vocabulary.count(word)
        return n

    def of(self, text: str | None) -> int:
        """Tokens of a whole text, with a blank put before it as the tokenizer does."""
        if not text:
            return 0
        return sum(map(self.__getitem__, WORD.findall(BLANK + text.replace(" ", BLANK))))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(shared.value)
        for texts in batches:
            yield pd.Series([counts.of(t) for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", tokens(text))


def document_tokens(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` under the pieces of a sentencepiece model file.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        vocabulary = Vocabulary.from_model(f.read())
    return count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary).drop("text")
