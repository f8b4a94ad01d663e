"""Group the spelling variants of a corpus's words around their most frequent forms.

Words are near if one inserted, deleted or replaced letter turns one into the other.  The
vocabulary is held as a bit-sliced index: for each position and letter, a bitset of the
words with that letter there.  A word is compared with all indexed words at once.  Letter by
letter, four bitsets say which of them agree so far without an error, with a replaced, an
added or a dropped letter; the last two read the slices of the next and previous position.

One edit leaves one half of a word as it is, so words only meet others that share a half of
one length.  Those meeting places are dealt to blocks, each with an index of its own.  A half
that very many words share is split over several blocks, which every word with it visits.

Defined cases: null texts have no words; repeated rows count each time; a word without near
words is its own root; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lander.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is at least so many times as frequent as its variant.
TIMES = 5
#: Words in the index of one block.
BLOCK = 2_000


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, run): every run of letters long enough for a word, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))
    long = F.explode(runs).alias("run")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (
        docs.select("doc_id", long).where(F.length("run") >= LEAST_LETTERS)
        .select("doc_id", F.translate("run", upper, lower).alias("run"))
    )


def vocabulary(runs: DataFrame) -> DataFrame:
    """(word, n): the words that are long and frequent enough to count as spellings."""
    long = runs.where(F.length("run") >= LEAST_LETTERS)
    return long.groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_words(words: list[str], listed: list[str]) -> dict[str, list[int]]:
    """For each of ``words``, which of the ``listed`` ones are one edit away, by their places."""
    slices: dict[tuple[int, str], int] = defaultdict(int)
    lengths: dict[int, int] = defaultdict(int)
    for k, word in enumerate(listed):
        lengths[len(word)] |= 1 << k
        for at, letter in enumerate(word):
            slices[at, letter] |= 1 << k
    found = {}
    for word in words:
        exact, replaced, added, dropped = (1 << len(listed)) - 1, 0, 0, 0
        for at, letter in enumerate(word):
            dropped = dropped & slices.get((at - 1, letter), 0) | exact
            added = (added | exact) & slices.get((at + 1, letter), 0)
            here = slices.get((at, letter), 0)
            still = exact & here
            replaced = replaced & here | exact ^ still
            exact = still
        n = len(word)
        hits = replaced & lengths.get(n, 0) | (added | exact) & lengths.get(n + 1, 0) | dropped & lengths.get(n - 1, 0)
        places = []
        while hits:
            low = hits & -hits
            places.append(low.bit_length() - 1)
            hits ^= low
        if places:
            found[word] = places
    return found


def _meetings(words: DataFrame) -> DataFrame:
    """(half, listed, word, n): a word is listed by its own halves and looks for near lengths."""
    size = F.length("word")

    def halves(change: int) -> list[Column]:
        other = size + change
        head = F.floor(other / 2).cast("int")
        front = F.substring(F.col("word"), F.lit(1), head)
        back = F.substring(F.col("word"), size - (other - head) + 1, other - head)
        return [
            F.struct(F.concat_ws(" ", other, F.lit(side), part).alias("half"), F.lit(change == 0).alias("listed"))
            for side, part in (("front", front), ("back", back))
        ]

    places = F.array(*[h for change in (-1, 0, 1) for h in halves(change)])
    return words.select("word", "n", F.explode(places).alias("m")).select("m.*", "word", "n")


def near_pairs(words: DataFrame, count: int) -> DataFrame:
    """(word, near, near_n): all pairs of the ``count`` distinct ``words`` that one edit parts."""
    meetings = _meetings(words)
    crowded = (
        meetings.where("listed").groupBy("half").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")).where("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1))
    own = F.array(F.pmod(F.xxhash64("word"), parts))
    placed = meetings.join(crowded, "half", "left").withColumn(
        "part", F.explode(F.when(F.col("listed") & (parts > 1), own).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1)))
    )
    # Listed words look for others of their length, too: in the parts where they aren't listed.
    others = meetings.where("listed").join(crowded, "half").select(
        "half", F.lit(False).alias("listed"), "word", "n", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    blocks = max(1, 2 * count // BLOCK)
    block = F.pmod(F.xxhash64("half", "part"), F.lit(blocks)).alias("block")

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        listed = rows[rows.listed].drop_duplicates("word")
        names, counts = listed.word.tolist(), listed.n.tolist()
        hits = near_words(rows.word.unique().tolist(), names)
        out = [(w, names[k], counts[k]) for w, places in hits.items() for k in places]
        return pd.DataFrame(out, columns=["word", "near", "near_n"])

    both = placed.unionByName(others).select(block, "listed", "word", "n")
    return both.groupBy("block").applyInPandas(look, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): where each chain of forms ends.  Steps double, as do the words they skip."""
    reached = forms.select("word", F.col("form").alias("root"))
    # Counts grow along a chain, which bounds its length.
    for _ in range(math.ceil(math.log2(max(2, math.log(max(most, 2), TIMES) + 1)))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached, _ = materialize(
            reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots"
        )
    return reached


def variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct ``words`` with its count ``n``.

    A word's form is its most frequent near word, if that is ``TIMES`` times as frequent; ties
    go to the first in code-point order.  The root is where following the forms ends.
    """
    words, seen = materialize(words.select("word", "n"), "vocabulary", F.count(F.lit(1)).alias("words"), F.max("n").alias("most"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_pairs(words, seen["words"]).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= TIMES * F.col("n")
    judged, _ = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where(F.col("form").isNotNull()), seen["most"] or 0)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
