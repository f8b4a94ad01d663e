"""URL filtering by host and path rules, and by character language models beyond them.

Rules decide the URLs they fit.  Those URLs also teach two character models, one of
accepted and one of blocked URLs: interpolated Markov models whose order varies with the
support of each context.  A URL without a rule is judged by the difference of its mean
log-likelihoods per character against a threshold calibrated on held-out ruled URLs.

The exact n-gram counts of all ruled URLs make up a table that grows with them.  It is
joined with the n-grams of the URLs to judge, so no task holds a whole model.

Defined cases: a null URL or one without ``://`` has an empty host and path, fits no rule
and is judged on its text (nothing, for null) like any other; without both kinds of ruled
URLs to learn from, everything without a rule is allowed.  Rows and columns all stay;
columns named ``host``, ``path``, ``rule``, ``verdict`` or ``margin`` are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lander.session import materialize
from lander.sources.tables import read_table

ORDER = 5
SUPPORT = 4.0
FOLDS = 5
BINS_PER_UNIT = 100


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains, and a prefix of the path; ``site`` is ``host/prefix``."""

    site: str
    verdict: str

    def fits(self) -> Column:
        host, path = self.site.split("/", 1)
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)


RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)


def parse(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``."""
    u = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(u, "://")
    rest = F.when(at > 0, F.substring(u, at + 3, F.length(u))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower()),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def apply_rules(parsed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest fitting rule; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.site)):
        rule = F.when(r.fits(), r.site).otherwise(rule)
        verdict = F.when(r.fits(), r.verdict).otherwise(verdict)
    return parsed.withColumns({"rule": rule, "verdict": verdict})


def grams(urls: DataFrame) -> DataFrame:
    """A row for each character of every ``text``, and its end: ``gram`` has it and those before it."""
    chars = F.split(F.concat(F.lit("\x02" * ORDER), "text", F.lit("\x03")), "")
    each = F.transform(F.sequence(F.lit(1), F.size("_chars") - ORDER), lambda i: F.array_join(F.slice("_chars", i, ORDER + 1), ""))
    return urls.withColumn("_chars", chars).withColumn("gram", F.explode(each)).drop("_chars", "text")


def _smoothed(counts: DataFrame, orders: range, length: int) -> DataFrame:
    """Refine ``p0`` and ``p1`` of each ``gram`` of ``length`` characters by contexts of these orders."""
    for k in orders:
        context, own = F.substring("gram", length - k, k), F.substring("gram", length - k, k + 1)
        # The pair before the last character is part of every longer context, so rows are dealt once.
        pair = ["pair"] if "pair" in counts.columns else []
        seen, before = Window.partitionBy(*pair, own), Window.partitionBy(*pair, context)
        counts = counts.withColumns(
            {f"p{c}": (F.sum(f"n{c}").over(seen) + SUPPORT * F.col(f"p{c}")) / (F.sum(f"n{c}").over(before) + SUPPORT) for c in (0, 1)}
        )
    return counts


def gram_margins(counts: DataFrame) -> DataFrame:
    """``gram`` and the log-likelihood of its last character, accepted model less blocked one.

    ``counts`` has each gram once, with its counts ``n0`` in blocked and ``n1`` in accepted URLs.
    """
    short = counts.groupBy(F.substring("gram", ORDER, 2).alias("gram")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    short = _smoothed(short.withColumns({"p0": F.lit(1 / 128), "p1": F.lit(1 / 128)}), range(2), 2)
    start = short.select(F.col("gram").alias("_end"), "p0", "p1")
    paired = counts.withColumn("_end", F.substring("gram", ORDER, 2)).join(F.broadcast(start), "_end").drop("_end")
    dealt = paired.withColumn("pair", F.substring("gram", ORDER - 1, 2)).repartition("pair")
    return _smoothed(dealt, range(2, ORDER + 1), ORDER + 1).select("gram", (F.log("p1") - F.log("p0")).alias("part"))


def margins(urls: DataFrame) -> DataFrame:
    """``id`` and ``margin``: mean log-likelihood per character, accepted model less blocked one.

    ``urls`` has ``id``, ``text``, and ``n0`` and ``n1``: how often it teaches either model.
    """
    each = grams(urls)
    counts = each.groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    return each.select("id", "gram").join(gram_margins(counts), "gram").groupBy("id").agg(F.avg("part").alias("margin"))


def calibrated(scored: DataFrame) -> float:
    """The margin from which accepting gives the best balanced accuracy on (margin, good, bad)."""
    bins = (
        scored.groupBy(F.floor(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "margin")) * BINS_PER_UNIT).alias("bin"))
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .toPandas()
        .sort_values("bin")
    )
    if not bins.good.sum() or not bins.bad.sum():
        return 0.0
    good_above = 1 - (bins.good.cumsum() - bins.good) / bins.good.sum()
    bad_below = (bins.bad.cumsum() - bins.bad) / bins.bad.sum()
    right = (good_above + bad_below).to_numpy()
    # Between two bins any threshold does equally well; the middle leaves both sides room.
    at = int(np.argmax(right))
    edges = bins.bin.to_numpy(np.float64) / BINS_PER_UNIT
    return float(edges[at] + edges[max(at - 1, 0)]) / 2


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the model's ``margin``.

    The margin is relative to the calibrated threshold, so 0 or more allows.
    """
    judged = apply_rules(parse(pages, url), rules)
    rows = judged.groupBy(F.col(url).cast("string").alias("url"), F.col("verdict").alias("known")).agg(F.count("*").alias("n"))
    held_out = F.crc32("url") % FOLDS == 0
    count = lambda verdict, where: F.when((F.col("known") == verdict) & F.col("url").isNotNull() & where, F.col("n")).otherwise(0)
    each, seen = materialize(
        rows.select(
            F.monotonically_increasing_id().alias("id"), "url", F.coalesce("url", F.lit("")).alias("text"),
            count("block", ~held_out).alias("n0"), count("allow", ~held_out).alias("n1"),
            count("block", held_out).alias("bad"), count("allow", held_out).alias("good"),
        ),
        "url-filter", F.sum("n0").alias("n0"), F.sum("n1").alias("n1"),
    )
    if not (seen["n0"] and seen["n1"]):
        scored = judged.withColumn("margin", F.lit(0.0))
    else:
        found = margins(each.select("id", "text", "n0", "n1")).join(each, "id").select("url", "good", "bad", "margin")
        found, _ = materialize(found, "url-filter")
        threshold = calibrated(found.where("good + bad > 0"))
        own = found.select(F.col("url").alias("_url"), (F.col("margin") - threshold).alias("_margin"))
        scored = judged.drop("margin").join(own, F.col(url).eqNullSafe(F.col("_url")), "left")
        scored = scored.withColumnRenamed("_margin", "margin").drop("_url")
    return scored.withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("margin") >= 0, "allow").otherwise("block"))
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every URL of the ``pages`` table."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "margin")
