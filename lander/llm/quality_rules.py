"""Document quality rules: a threshold table compiled into one Spark projection.

``measure`` adds the counts a rule can refer to, ``verdict`` turns a table of thresholds
into one boolean expression over ratios of those counts.  Everything is built-in column
functions, so a scan with these columns is a single map stage without any shuffle.

Defined cases: null and empty texts have zero of everything and fail the word minimum;
repeated rows are judged alike, one by one; all input columns are kept, and a column of
the input that has the name of a count is replaced by the count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.sources.tables import read_table

BLANKS = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is it for on with as by this that was are at from be or not have "
    "der die und das den von zu ein eine ist nicht mit für auf des sich im dem auch "
    "le la les de des et un une du en que qui dans pour par sur est au avec ce il elle "
    "el los las y una por con no se lo su para como del al más"
).split()


@dataclass(frozen=True)
class Threshold:
    """Keep a document while ``low * per <= count <= high * per``; ``per`` is a count too."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def holds(self) -> Column:
        per = F.col(self.per) if self.per else F.lit(1)
        checks = F.lit(True)
        if self.low is not None:
            checks = checks & (F.col(self.count) >= F.lit(self.low) * per)
        if self.high is not None:
            checks = checks & (F.col(self.count) <= F.lit(self.high) * per)
        return checks


BASE_RULES = (
    Threshold("enough_words", "n_words", low=20),
    Threshold("few_repeated_passages", "n_repeat_words", "n_words", high=0.3),
)

STYLE_RULES = (
    Threshold("word_length", "word_chars", "n_words", low=2, high=20),
    Threshold("few_symbols", "n_symbols", "n_words", high=0.3),
    Threshold("few_repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Threshold("few_shouted_words", "n_shouted", "n_words", high=0.5),
    Threshold("stop_words", "n_stop_words", "n_words", low=0.05),
)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _spaced(text: Column) -> Column:
    for c in BLANKS:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def _add(df: DataFrame, **columns: Column) -> DataFrame:
    return df.withColumns(columns)


def _with_runs(measured: DataFrame) -> DataFrame:
    """Add ``_runs``: one 64-bit hash per run of eight words of ``_words``.

    They come from hashes of runs of one, two and four words.  Each step is a column of
    its own, as a nested expression would work out the steps below it again and again.
    """
    out = _add(measured, _runs=F.transform("_words", lambda w: F.xxhash64(w)))
    step = 1
    while step < WINDOW:
        later = F.slice("_runs", F.lit(step + 1), F.size("_runs"))
        out = _add(out, _runs=F.zip_with("_runs", later, lambda a, b: F.xxhash64(a, b)))
        step *= 2
    whole = F.greatest(F.size("_words") - F.lit(WINDOW - 1), F.lit(0))
    return _add(out, _runs=F.slice("_runs", F.lit(1), whole))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each document's whole text that the rules refer to.

    ``n_repeat_words`` counts words inside eight-word runs that the text has twice or
    more.  Runs are compared by 64-bit hashes within one document.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    out = _add(
        docs,
        _words=F.array_remove(F.split(_spaced(t), " "), ""),
        _lines=F.filter(F.split(t, "\n"), lambda line: F.trim(_spaced(line)) != ""),
        word_chars=F.length(_without(t, BLANKS + " ")).cast("long"),
        n_symbols=(F.length(t) - F.length(_without(t, SYMBOLS))).cast("long"),
        n_shouted=F.regexp_count(t, F.lit(r"\p{Lu}{2,}")).cast("long"),
    )
    out = _add(
        out,
        n_words=F.size("_words").cast("long"),
        n_lines=F.size("_lines").cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_stop_words=F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
    )
    out = _with_runs(out)
    repeated = F.size(F.array_distinct("_runs")) < F.size("_runs")
    out = _add(
        out,
        _sorted=F.when(
            repeated,
            F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def same(run: Column, i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["h"] == run["h"], F.lit(False))

    out = _add(
        out,
        _starts=F.sort_array(
            F.transform(
                F.filter("_sorted", lambda p, i: same(p, i - 1) | same(p, i + 1)), lambda p: p["i"]
            )
        ),
    )
    covered = F.aggregate(
        F.zip_with(
            "_starts",
            F.slice("_starts", F.lit(2), F.size("_starts")),
            lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)),
        ),
        F.lit(0),
        lambda total, step: total + step,
    )
    # The row id, never negative, keeps filters on the counts above this column.  Pushed
    # below it, they would work out each step as often as the steps after it refer to it.
    covered = F.when(F.monotonically_increasing_id() >= 0, covered)
    out = _add(out, n_repeat_words=F.coalesce(covered, F.lit(0)).cast("long"))
    return out.drop("_words", "_lines", "_runs", "_sorted", "_starts")


def verdict(rules: tuple[Threshold, ...]) -> Column:
    """True where a measured document keeps every threshold of the table."""
    holds = F.lit(True)
    for rule in rules:
        holds = holds & rule.holds()
    return holds


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts, ``base_failed`` and ``kept``."""
    measured = measure(docs, text)
    return measured.withColumns(
        {"base_failed": ~verdict(BASE_RULES), "kept": verdict(BASE_RULES + STYLE_RULES)}
    )


def passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, as they are."""
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text).alias("text"))
    return judge(whole).where("kept").select("_doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    return judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_shouted", "n_stop_words",
    )
