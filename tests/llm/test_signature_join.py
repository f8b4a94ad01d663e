"""Near-duplicate classes by signatures against all pairs compared in plain Python."""

import random

import numpy as np

from lander.llm import signature_join as J


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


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
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É a b c d", "é a b c d"]
    passage = [word() for _ in range(60)]
    for _ in range(8):
        base = [word() for _ in range(rng.choice([12, 60, 200]))]
        if rng.random() < 0.5:
            base += passage
        for _ in range(14):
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


def test_few_texts_of_a_large_group_are_compared(spark, monkeypatch):
    # Made-up families of copies: each first member is near the common text, the others only near their own family.
    rng, base = random.Random(3), [f"w{k}" for k in range(150)]

    def edited(words, edits):
        places = rng.sample(range(0, 150, 5), edits)
        return [f"edit{rng.random()}" if k in places else w for k, w in enumerate(words)]

    families = [edited(base, 4) for _ in range(8)]
    texts = [base, *families, *(edited(f, 1) for f in families for _ in range(30))]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    compared, confirm = [], J._confirmed
    monkeypatch.setattr(J, "_confirmed", lambda pairs, docs: compared.append(pairs.count()) or confirm(pairs, docs))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == classes(rows)
    assert sum(compared) < 6 * len(rows)


def test_copies_edited_in_different_places_are_not_all_compared(spark, monkeypatch):
    # Made-up copies of one text, each too far from it and from nearly all others to link.
    rng, base = random.Random(4), [f"w{k}" for k in range(150)]
    texts = [base]
    for _ in range(200):
        places = rng.sample(range(0, 150, 5), 6)
        texts.append([f"{w}-{rng.randrange(20)}" if k in places else w for k, w in enumerate(base)])
    # One copy of a copy links with it alone.
    texts.append(["again", *texts[7][1:]])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    met, close = [], J._close
    monkeypatch.setattr(J, "_close", lambda pairs: met.append(pairs.count()) or close(pairs))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == classes(rows)
    assert got[201][1] == 7
    assert sum(met) < 5 * len(rows)


def test_rows_that_share_an_id_count_as_one_document(spark):
    rng = random.Random(5)
    one, other = ([f"{x}{k}" for k in range(60)] for x in "ab")
    near = lambda words: " ".join([*words[:-1], f"end{rng.random()}"])
    rows = [(1, near(one)), (2, near(one)), (2, near(one)), (2, near(other)), (3, near(other)), (4, " "), (4, near([f"c{k}" for k in range(60)]))]
    got = {(r.doc_id, r.component_id) for r in J.near_duplicates(spark.createDataFrame(rows + rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << J.BITS, (200, J.HASHES), np.uint64)
    other = one.copy()
    for k in range(200):
        other[k, rng.choice(J.HASHES, J.DISTANCE, replace=False)] ^= np.uint64(1)
    shared = (J.keys(one) == J.keys(other)).any(axis=1)
    assert shared.all()
    assert not (J.keys(one[:100]) == J.keys(one[100:])).any()


def test_signature_distance_follows_the_overlap():
    rng = np.random.default_rng(2)
    sets = rng.integers(0, 1 << 63, (300, 1000), np.uint64)
    apart = [(J.signature(s[:900]) != J.signature(s[100:])).mean() for s in sets]
    assert abs(np.mean(apart) - 0.2) < 0.01 and max(apart) <= J.DISTANCE / J.HASHES


def test_empty_table(spark):
    assert J.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_take_few_stages(spark):
    # With many partitions each stage costs hundreds of tasks, however few rows it has.
    rows, tracker = made_up(), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("signature-stages", "classes of made-up texts")
    try:
        J.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("signature-stages"))
    stages = map(tracker.getStageInfo, {s for job in jobs for s in job.stageIds})
    assert sum(s is not None and s.numCompletedTasks > 0 for s in stages) < 150
