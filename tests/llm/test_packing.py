"""Packing as an exact round trip, with few sequences."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lander.llm import packing as P


def test_best_two_fit_is_tight():
    rng = random.Random(2)
    for top in (10, 100):
        lengths = [rng.randint(1, top) for _ in range(3000)]
        sequences = P.best_two_fit(lengths, 100)
        assert sorted(i for s in sequences for i in s) == list(range(3000))
        assert all(sum(lengths[i] for i in s) <= 100 for s in sequences)
        assert len(sequences) <= 1.02 * sum(lengths) / 100 + 1
    # 60 + 30 leaves room that 20 + 20 instead of 30 fills.
    assert sorted(map(len, P.best_two_fit([60, 30, 20, 20], 100))) == [1, 3]


def test_round_trip(spark):
    definition = P.tokenizer_definition()
    plain = Tokenizer.from_str(definition)
    rng = random.Random(4)
    some = ["".join(rng.choice(["the ", "né", "  ", "\n", "🙂", "x9 ", "don't ", "\t", "日本 "]) for _ in range(rng.randint(1, 900)))
            for _ in range(150)]
    some += [None, "", " ", "a<|endoftext|>b", "word " * 30_000, "the" + " the" * 1022, "the" + " the" * 1023]
    rows = [(i, t, "clash") for i, t in enumerate(some)] + [(None, "no id", "clash"), (3, some[3], "clash")]
    got = P.pack(spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(3), definition).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= 1024 and (r.piece == 0 or r.length == 1024)
        whole[r.doc_id].append((r.start, r.piece, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows[:-2]:
        parts = sorted(whole[i])[:: 2 if i == 3 else 1]
        assert [x for p in parts for x in p[2]] == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p[1] for p in parts] == list(range(len(parts)))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 1024 + 1
    assert P.pack(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0


def test_very_long_blanks_before_a_letter():
    import os
    import time

    from tokenizers import Tokenizer

    from lander.llm.tokens import Encoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain = Encoder(open(path).read()), Tokenizer.from_file(path)
    for blank in " \t\n":
        text, start = "a" + blank * 2_000_000 + "b", time.time()
        assert encoder.ids(text).tolist() == encoder.plain_ids(text) == plain.encode(text, add_special_tokens=False).ids
        assert time.time() - start < 60
