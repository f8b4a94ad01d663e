"""Shares of the mix at every slot, and whole results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lander.llm import source_mix as M


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 3, "b": 2, "c": 2}, {"a": 50, "b": 1, "c": 17, "d": 9}])
def test_less_than_one_block_from_the_share(weights):
    period, slots = sum(weights.values()), M.one_period(weights)
    assert sorted(x for s in slots.values() for x in s) == list(range(period))
    for name, w in weights.items():
        for slot in range(period + 1):
            assert abs(sum(x < slot for x in slots[name]) - slot * w / period) < 1


def test_every_block_gets_its_own_slot():
    rng = random.Random(1)
    for _ in range(30):
        weights = {s: rng.randint(1, 9) for s in "abcde"}
        blocks = {s: rng.randint(0, 40) for s in "abcde"}
        taken = []
        for _, first, end, start, period, slots in M.stretches(weights, blocks):
            taken += [start + i // len(slots) * period + slots[i % len(slots)] for i in range(end - first)]
        assert sorted(taken) == list(range(sum(blocks.values())))


def test_mix_keeps_rows_and_weights(spark):
    rows = [(i, "ab" * 10, "hot" if i % 3 else "cold", "clash") for i in range(3000)]
    rows += [(None, None, None, "x"), (7, "", "rare", "x"), (7, "", "rare", "x"), (8, "long" * 5000, "hot", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block string")
    placed = M.mixed(docs, {"hot": 1, "cold": 2, M.OTHERS: 1}, F.length("text"), block=200)
    got = placed.orderBy("slot", "place").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    seen = Counter()
    for r in got:
        if r.slot < 120 and r.doc_id != 8:
            seen[r.pool] += 1
    assert abs(seen["cold"] - 2 * seen["hot"]) <= 30
    ordered = M.in_mixed_order(docs, {"hot": 1, "cold": 1})
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert M.in_mixed_order(docs.limit(0)).count() == 0
