"""The classifier on made-up texts: accuracy on rows that taught it nothing, and odd rows."""

import random

from lander.llm import toxicity as X


def made_up(n, seed):
    # Invented words; "grumblar" and "snarfol" stand for insults.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else
                 "".join(rng.choice(["ba", "ko", "mi", "tu", "se"]) for _ in range(3)) for _ in range(rng.randint(20, 80))]
        toxic = i % 4 == 0
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["Grumblar!", "snarfol", "snarfolest"]))
        rows.append((seed * 100000 + i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    known, new = made_up(900, 1), made_up(200, 2)
    schema = "doc_id long, text string, toxic int"
    labels = spark.createDataFrame([(i, y) for i, _, y in known] + [(None, 1), (5, None), (6, 1)], "doc_id long, toxic int")
    words, toxic = X.labelled_sample(spark.createDataFrame(known, schema), labels)
    assert len(words) == 900 and toxic.sum() == 225
    net = X.train(words, toxic)
    odd = [(None, None, 0), (1, "", 0), (1, "", 0), (2, "the " * 200_000 + "grumblar", 1)]
    got = X.score(spark.createDataFrame(new + odd, schema).withColumnRenamed("toxic", "score2"), net).collect()
    assert len(got) == 204 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == r.score2 for r in got) >= 190
    assert [r.predicted for r in got[-4:]] == [0, 0, 0, 1]


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.score, r.predicted) for r in X.score(docs, None).collect()] == [(0.0, 0)] * 2
    words, toxic = X.labelled_sample(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert words == [] and len(toxic) == 0
