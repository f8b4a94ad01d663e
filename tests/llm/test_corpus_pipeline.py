"""The pipeline on made-up documents: what each stage decides shows in the next one's input."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np

import corpus_pipeline as P
from lander.llm import packing


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "".join(rng.choice("abcde") for _ in range(6))]) for _ in range(80))
    first, second = prose(), prose()
    # The password is made up.
    rows = [(1, first, "en", "src0", 1), (2, first + " more", "en", "src1", 1), (3, second + " password=hunter2222", None, None, None),
            (4, "too short", "en", "src0", 9), (5, None, None, None, None), (6, prose().upper(), "en", "src2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = []
    for _, stage in P.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append(sorted(r.doc_id for r in docs.collect()))
    assert seen == [[1, 2, 3], [1, 3], [1, 3], [1, 3]]
    assert not [r for r in docs.collect() if "hunter" in r.text]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    packed = P.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 3} and all(np.frombuffer(r.ids, "<u4")[-1] == 2 for r in packed)


def test_sequences_follow_the_mix(spark, tmp_path):
    rng = random.Random(3)
    words = ["the", "of", "river", "stone", "and", "light"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(50, 200) * (1 + i % 5))), None, f"src{i % 5}", None) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mix = P.source_weights(spark, docs, "")
    order = [r.doc_id for r in mix.select("doc_id").collect()]
    # Files of unlike size are read in another order than they were written in.
    mix.write.option("maxRecordsPerFile", 1700).parquet(str(tmp_path / "mix"))
    packed = P.pack(spark, spark.read.parquet(str(tmp_path / "mix")), "").select("doc_id", "sequence_id", "offset", "length").collect()
    length = Counter()
    for r in packed:
        length[r.doc_id] += r.length
    assert set(length) == set(order) and length.total() > 3 * packing.STRETCH_TOKENS
    due = dict(zip(order, accumulate((length[d] for d in order), initial=0)))
    read = 0
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert abs(due[r.doc_id] - read) <= 1.1 * packing.STRETCH_TOKENS
        read += r.length
