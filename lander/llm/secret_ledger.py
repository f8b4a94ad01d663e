"""Secret scans over every version of every text, each content scanned once.

A ledger keeps one row per scanned content: its SHA-256, the rule versions that have run
over it and the spans they found.  A scan addresses all given versions by content, runs
only the (content, rule version) pairs the ledger lacks, appends them, and joins the
ledger's spans back to every row that holds the content, copies included.

Defined cases: a null text counts as empty; rows are returned one for one, repeated rows
and null ids included, with all their columns; input columns named ``spans`` or
``_blob`` are replaced.  Spans are in code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.plans.store import append_or_create, read_table
from lander.session import work_dir
from lander.sources import tables

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
STORED_SPANS = "array<struct<start:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` is long enough.

    ``hints`` are lower-case strings of which a text holds one wherever the pattern can
    match; texts without any are passed over.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    ignore_case: bool = False
    version: int = 1
    hints: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, 2, True, hints=("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    # Runs shorter than the minimum fail anyway, so the pattern asks for the length at once.
    Rule("hex", r"[0-9a-f]{24,}", 24),
)

MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 40, hints=("private key-----",)),
    # Starting only after another character keeps long runs of token characters from being read again and again.
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30, version=2, hints=("eyj",)),
    Rule("url_login", r"://[^\s/:@]+:([^\s/:@]+)@", 3, 1, hints=("://",)),
    Rule("service_key", r"\b(?:gh[pousr]_|xox[abprs]-|AIza)[A-Za-z0-9_-]+", 20,
         hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "xox", "aiza")),
)

RULES = BASE_RULES + MORE_RULES


def find_spans(text: str, due: set[str], rules: tuple[Rule, ...], compiled: list[re.Pattern]) -> list[dict]:
    """Spans in ``text`` of those rules whose id is in ``due``."""
    found, low = [], text.lower()
    for rule, pattern in zip(rules, compiled):
        if rule.id not in due or rule.hints and not any(h in low for h in rule.hints):
            continue
        for m in pattern.finditer(text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append({"start": m.start(), "end": m.end(), "kind": rule.kind})
    return found


def _scan(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.ignore_case else 0)) for r in rules]
        for batch in batches:
            spans = [
                find_spans(text.as_py(), set(due.as_py()), rules, compiled)
                for text, due in zip(batch.column("text"), batch.column("due"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_blob"), batch.column("due"), pa.array(spans, pa.list_(span))],
                ["blob", "rules", "spans"],
            )

    return contents.select("_blob", "text", "due").mapInArrow(run, f"blob binary, rules array<string>, spans {STORED_SPANS}")


def scan_versions(
    versions: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``versions`` with a ``spans`` array, after scanning what ``ledger`` has not seen.

    ``ledger`` is the path of the ledger table, created by the first scan.  Raising a
    rule's version makes every content due for that rule alone.
    """
    spark = versions.sparkSession
    current = F.array(*[F.lit(r.id) for r in rules])
    named = versions.withColumn("_blob", F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    contents = named.select("_blob", F.coalesce(F.col(text), F.lit("")).alias("text")).dropDuplicates(["_blob"])
    known = read_table(spark, ledger)
    if known is None:
        due = contents.withColumn("due", current)
    else:
        # A ledger row per scan and content; few scans touch the same content again.
        seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        due = contents.join(seen, contents["_blob"] == seen["blob"], "left").withColumn(
            "due", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
        )
    table = append_or_create(_scan(due.where(F.size("due") > 0), rules), ledger)
    # Spans that older versions of a rule left in the ledger don't count.
    ids = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.id)])
    valid = F.filter("spans", lambda s: F.array_contains("rules", F.element_at(ids, s["kind"])))
    # A span's rank is its rule's place in today's list, whatever it was when the span was found.
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    ours = F.transform(
        valid, lambda s: F.struct(s["start"].alias("start"), F.element_at(ranks, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    found = (
        table.where(F.size("spans") > 0)
        .select(F.col("blob").alias("_blob"), ours.alias("spans"))
        .groupBy("_blob")
        .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
    )
    return (
        named.drop("spans")
        .join(found, "_blob", "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))
        .drop("_blob")
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every character of the spans replaced by ``*``; its length stays."""
    return F.aggregate(
        spans,
        text,
        lambda t, s: F.overlay(t, F.repeat(F.lit("*"), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"]),
    )


def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with secrets masked in ``text``; all rows and columns stay."""
    found = scan_versions(docs, ledger)
    return found.withColumn(
        "text", F.when(F.size("spans") > 0, mask(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    ).select(docs.columns)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every text of the ``documents`` table, scanned into a new ledger."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_versions(docs, f"{work_dir(spark, 'secret-ledger')}/scans")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[_count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
