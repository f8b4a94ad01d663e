"""Quality counts against a plain Python count, on built rows."""

import random
import re
from collections import Counter

from lander.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {r for r, n in Counter(runs).items() if n > 1}
    covered = {i + k for i, r in enumerate(runs) if r in twice for k in range(8)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def texts():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "a", "né", "of", "x#", "日本", "🙂", "end.", "<b>"])
    out = [None, "", " ", "\n\n", "one", "a b c d e f g h", "a b c d e f g h\n" * 3, " x y \x0b\x0c z",
           "w " * 30, " ".join(str(i) for i in range(20000)) + "\n" + " ".join(str(i) for i in range(15))]
    for n in (5, 19, 20, 21, 60, 300):
        for _ in range(6):
            words = [word() for _ in range(n)]
            cut = rng.randrange(n)
            words += words[cut:cut + rng.randrange(25)]
            out.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\t", "\r\n"]) for w in words))
    return out


def test_counts_match_plain_python(spark):
    data = [(i, t, "clash") for i, t in enumerate(texts())] * 2
    got = Q.judge(spark.createDataFrame(data, "doc_id long, text string, n_words string")).collect()
    assert len(got) == len(data)
    text = {i: t for i, t, _ in data}
    for r in got:
        want = counted(text[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, r.doc_id
        assert not (r.base_failed and r.kept)


def test_styles_are_told_apart(spark):
    # Made-up texts: plain prose stays, symbol litter, shouting and lists without sentences go.
    prose = "The cat sat on the mat and it was happy with the warm sun that came in from the garden for a day."
    rows = [(1, prose), (2, " ".join(w + "###" for w in prose.split())), (3, prose.upper()),
            (4, " | ".join(f"item{i}" for i in range(40)))]
    kept = {r.doc_id: r.kept for r in Q.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False}


def test_empty_table_and_native_plan(spark):
    empty = Q.judge(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
    plan = empty._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_a_filter_on_the_verdict_leaves_the_counts_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    steps = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(")
    assert 0 < steps(Q.passing(docs)) <= steps(Q.judge(docs))
