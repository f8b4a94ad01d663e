"""Repeated passages against a plain search of every 50-byte string."""

import random

from lander.llm import repeated_passages as R


def plain(rows):
    seen, out = {}, {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        b = data[i]
        gone = set()
        for k in range(len(b) - 49):
            s = b[k:k + 50]
            if seen.setdefault(s, i) < i:
                gone.update(range(k, k + 50))
        spans = sum(k - 1 not in gone for k in gone)
        out[i] = (len(b), len(gone), spans, bytes(x for k, x in enumerate(b) if k not in gone))
    return out


def made_up():
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abé") for _ in range(3))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 300, "ab" * 100, "ba" * 90]
    for _ in range(120):
        parts = [rng.choice(passages)[rng.randrange(20):] if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 30)))
                 for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice(["", "\n", " "]).join(parts))
    texts += texts[20:40]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def check(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows] + [(None, "x" * 80, "clash")], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.without_repeats(docs).collect()}
    assert got.pop(None) == (80, 0, 0, b"x" * 80)
    assert got == plain(rows)


def test_matches_plain_search(spark):
    check(spark)


def test_long_texts_in_parts(spark):
    # Parts of a few bytes, so that every text has several.
    text = "".join(random.Random(3).choice("abc") for _ in range(3000))
    whole = [s for s, *_ in R.runs(text, [])][0].tolist()
    before, R.PART = R.PART, 100
    try:
        assert [x for s, *_ in R.runs(text, []) for x in s.tolist()] == whole
    finally:
        R.PART = before


def test_empty_table(spark):
    assert R.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
