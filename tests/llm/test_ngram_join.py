"""Near-duplicate classes against all pairs compared in plain Python."""

import random

from lander.llm import ngram_join as J


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[x + 1:]:
            if a and 100 * len(a & b) >= 80 * len(a | b):
                lo, hi = sorted((find(i), find(j)))
                root[hi] = lo
    return {i: (len(s), find(i)) for i, s in sets}


def made_up():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É a b c d", "é a b c d"]
    passage = [word() for _ in range(60)]
    for _ in range(8):
        base = [word() for _ in range(rng.choice([12, 60, 200]))]
        if rng.random() < 0.5:
            base += passage
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice([word(), "same", "edit"])
            texts.append(rng.choice([" ", "\n"]).join(copy))
            # A chain: the next copy starts from this one.
            base = copy if rng.random() < 0.5 else base
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def test_classes_match_all_pairs(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows] + [(None, "one two", "clash")], "doc_id long, text string, n string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.near_duplicates(docs).collect()}
    assert got.pop(None) == (1, None)
    assert got == classes(rows)
    kept = J.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({c for _, c in got.values()})


def test_repeated_rows_leave_one(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, "x"), (None, "y"), (None, "y")]
    kept = J.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 3]


def test_empty_table(spark):
    assert J.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
