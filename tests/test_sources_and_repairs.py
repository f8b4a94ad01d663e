"""Header loads, loads side by side, sources of loads, repairs and trends against plain Python."""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import model as M
from lander.jobs import table
from lander.operators import lineage
from lander.operators.history import genre_list
from lander.plans import loads as plans
from lander.schemas import ARTIST_TABLE_SCHEMA, LANDING_LINES_SCHEMA, LANDING_OBJECTS_SCHEMA

IDENT = M.PAYLOAD + ["language_category"]
FULL = IDENT + ["ingest_datetime"]


@pytest.fixture(scope="module")
def t(root):
    return {n: M.load(root, n) for n in ("landing_objects", "landing_lines", "stored_artists")}


def got(df, cols=None):
    cols = cols or df.columns
    return M.bag([tuple(r[c] for c in cols) for r in df.collect()])


def by_header(lines):
    """(object_id, category, 13 typed values) of every artist file's records."""
    heads = {}
    for r in lines[lines.line_no == 0].itertuples():
        text = r.line.removesuffix("\r").removeprefix("﻿")
        names = next(csv.reader([text]), [])
        if all(names.count(c) == 1 for c in M.PAYLOAD):
            heads[r.object_id] = [names.index(c) for c in M.PAYLOAD]
    out = []
    for oid, _, key, _, f, _ in M.records(lines[lines.object_id.isin(heads)]):
        out.append((oid, *[M.typed_value(c, f[i] if i < len(f) else None) for c, i in zip(M.PAYLOAD, heads[oid])], M.category(key)))
    return heads, out


def _landed(spark, files: dict[str, list[str]]):
    lines = [(i, "b", key, n, text) for i, (key, texts) in enumerate(files.items()) for n, text in enumerate(texts)]
    objects = [(i, "b", key, 0, "", "0", None, None) for i, key in enumerate(files)]
    return spark.createDataFrame(lines, LANDING_LINES_SCHEMA), spark.createDataFrame(objects, LANDING_OBJECTS_SCHEMA)


def test_column_order_changes_nothing(spark, tmp_path):
    # Made-up artist values, with a quoted comma, a doubled quote and an empty field.
    values = dict(zip(M.PAYLOAD, ['"A, ""B"""', "50", "7", "l", "[]", "t", "", "1", "2020", "9", "TRUE", "u", "v"]))
    order = ["extra", *reversed(M.PAYLOAD)]
    files = {
        "korean_a.csv": [",".join(M.PAYLOAD), ",".join(values.values())],
        "korean_b.csv": [",".join(f'"{c}"' for c in order), ",".join({"extra": "x", **values}[c] for c in order) + ",more"],
        "notes.csv": ["artist_name,note", "a,b"],
        "twice.csv": [",".join([*M.PAYLOAD, "genres"]), ",".join(values.values())],
    }
    lines, objects = _landed(spark, files)
    result = plans.load_by_header(lines, objects, str(tmp_path / "t"))
    rows = [tuple(r)[:14] for r in result.table.collect()]
    assert rows == [('A, "B"', 50, 7, "l", "[]", "t", None, 1, "2020", 9, True, "u", "v", "korean")] * 2
    assert {r.object_key for r in result.other_files.collect()} == {"notes.csv", "twice.csv"}


def _sources(stored, objects, lines):
    rows = defaultdict(Counter)
    for r in M.typed(lines):
        rows[r[0]][tuple(M.norm(x) for x in r[5:])] += 1
    past = defaultdict(Counter)
    for r in stored[FULL].itertuples(index=False, name=None):
        past[M.norm(r[13]), M.norm(r[14])][tuple(M.norm(x) for x in r[:13])] += 1
    out = []
    for (cat, at), held in past.items():
        best = (0,)
        for o in objects.itertuples():
            if M.category(o.object_key) == cat and o.last_modified <= at:
                shared = sum((held & rows[o.object_id]).values())
                if shared:
                    best = max(best, (shared, o.last_modified, o.object_id, o.bucket, o.object_key))
        out.append((cat, at, sum(held.values()), *(best[2:] or (None,) * 3), best[0]))
    return M.bag(out)


def test_source_found_beyond_the_rarest_row(spark):
    # A made-up load of rows 1-6: version 0 has its rarest row alone, version 1 five others.
    typed = [(0, "k_a", "1"), *[(1, "k_a", str(i)) for i in range(2, 7)], *[(2, "k_b", str(i)) for i in range(2, 6)]]
    frame = spark.createDataFrame(typed, "object_id long, object_key string, artist_name string")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in ARTIST_TABLE_SCHEMA.fields if f.name not in ("artist_name", "language_category", "ingest_datetime")]
    at = F.timestamp_seconds(F.lit(100)).alias("ingest_datetime")
    stored = spark.range(1, 7).select(F.col("id").cast("string").alias("artist_name"), *empty, F.lit("k").alias("language_category"), at)
    objects = spark.createDataFrame([(i, "b", k) for i, k in enumerate(["k_a", "k_a", "k_b"])], "object_id long, bucket string, object_key string")
    objects = objects.withColumn("last_modified", F.timestamp_seconds(F.lit(50)))
    row = lineage.trace_loads(stored, objects, frame.select("*", *empty)).first()
    assert (row.load_rows, row.object_id, row.shared_rows) == (6, 1, 5)


def _number(text):
    m = re.fullmatch(r" *([+-]?[0-9]+)(?:\.0+)? *", text or "")
    return int(m[1]) if m and -(2**63) <= int(m[1]) < 2**63 else None


def test_repair_categories(spark, root, t):
    real = ("chinese", "japanese", "korean")
    rows = [[M.norm(x) for x in r] for r in M.rows_of(t["stored_artists"], FULL)]
    seen = defaultdict(Counter)
    for r in rows:
        if r[13] in real and r[3] is not None:
            seen[r[3]][r[13]] += 1
    changed = 0
    for r in rows:
        if r[13] not in real and seen[r[3]]:
            r[13] = min(seen[r[3]], key=lambda c: (-seen[r[3]][c], c))
            changed += 1
    df = table.repair_categories(spark, root)
    assert got(df, FULL) == M.bag(rows) and changed
    assert got(lineage.repair_categories(df, list(real)), FULL) == M.bag(rows)


def test_compact_table(spark, root, t):
    assert got(table.compact_table(spark, root), FULL) == M.bag(M.rows_of(t["stored_artists"], FULL))


def test_genre_trends(spark, root, t):
    month = lambda ts: ts.date().replace(day=1)
    artists, play = defaultdict(set), defaultdict(set)
    item = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
    for r in t["stored_artists"].itertuples():
        if M.norm(r.artist_link) is None:
            continue
        at = r.language_category, month(r.ingest_datetime)
        artists[at].add(r.artist_link)
        if r.genres and re.fullmatch(rf"\[ *(?:(?:{item}) *(?:, *(?:{item}) *)*)?\]", r.genres, re.S):
            for g in re.findall(item, r.genres, re.S):
                play[at, re.sub(r"\\(.)", r"\1", g[1:-1], flags=re.S)].add(r.artist_link)
    want = {}
    for cat in {c for c, _ in artists}:
        before = None
        for m in sorted(x for c, x in artists if c == cat):
            share = {g: len(a) / len(artists[cat, m]) for (at, g), a in play.items() if at == (cat, m)}
            for g in {*share, *(before or {})}:
                previous = None if before is None else before.get(g, 0.0)
                want[cat, m, g] = (len(play.get(((cat, m), g), ())), share.get(g, 0.0), previous)
            before = share
    df = table.genre_trends(spark, root)
    assert df.columns == ["language_category", "month", "genre", "artists", "share", "previous_share"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()} == want


def test_genre_lists(spark):
    texts = ["['a', \"b'c\"]", "[]", "[ 'x\\'y' ,'z' ]", "['a',]", "['a'", None, "a", "['a' 'b']", "['a, b']"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, t string").select("i", genre_list(F.col("t"))).collect()
    assert [r[1] for r in sorted(rows)] == [["a", "b'c"], [], ["x'y", "z"], [], [], [], [], [], ["a, b"]]
