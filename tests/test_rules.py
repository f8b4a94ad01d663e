"""Field typing, key categories and bag semantics on small rows the tests build."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lander.functions.keys import decode_key, key_category
from lander.operators import setops
from lander.sources.landing import landing_records, typed_rows

LINES_SCHEMA = "object_id bigint, bucket string, object_key string, line_no int, line string"


def _typed(spark, data_lines):
    rows = [(1, "b", "k", 0, "h")] + [(1, "b", "k", i + 1, x) for i, x in enumerate(data_lines)]
    df = spark.createDataFrame(rows, LINES_SCHEMA)
    out = typed_rows(landing_records(df)).orderBy("line_no")
    return [(r["_c0"], r["artist_name"], r["popularity"], r["top_track_explicit"], r["top_track_link"]) for r in out.collect()]


# Made-up records for the typing rules: rank, name, popularity, ..., explicit flag, link.
def _rec(rank, name, pop, explicit, extra=""):
    return f"{rank},{name},{pop},1,l,g,t,a,1,2020,1,{explicit},al,tl{extra}"


def test_typing_rules(spark):
    got = _typed(
        spark,
        [
            _rec("0", "ok", "1", "True"),
            _rec("1", "big", "3000000000", "FALSE"),
            _rec("2", "flt", "12.0", "1"),
            "3,short",
            _rec("4", "long", "5", "true", ",extra"),
            _rec("6", '""', "7", "false"),
            _rec("7", '"p, q"', "8", "true"),
            _rec("8", '"say ""hi"", ok"', "9", "true"),
            _rec("9", " pad ", " 5 ", "yes"),
            _rec("+10", "plus", "-6", "t"),
            "",
            _rec("11", "after blank", "٣", "TRUE"),
        ],
    )
    assert got == [
        (0, "ok", 1, True, "tl"),
        (1, "big", None, False, "tl"),
        (2, "flt", None, None, "tl"),
        (3, "short", None, None, None),
        (4, "long", 5, True, "tl"),
        (6, None, 7, False, "tl"),
        (7, "p, q", 8, True, "tl"),
        (8, 'say "hi", ok', 9, True, "tl"),
        (9, " pad ", None, None, "tl"),
        (10, "plus", -6, None, "tl"),
        (11, "after blank", None, True, "tl"),
    ]


def test_crlf_and_header_only(spark):
    rows = [(1, "b", "k", 0, "h\r"), (1, "b", "k", 1, _rec("5", "cr", "2", "true") + "\r"), (2, "b", "k2", 0, "h")]
    out = typed_rows(landing_records(spark.createDataFrame(rows, LINES_SCHEMA))).collect()
    assert [(r["object_id"], r["_c0"], r["top_track_link"]) for r in out] == [(1, 5, "tl")]


@pytest.mark.parametrize(
    "key,category",
    [
        ("korean_top100_artist-4.csv", "korean"),
        ("plain.csv", "plain.csv"),
        ("in/korean_a.csv", "in/korean"),
        ("my_dir/korean_a.csv", "my"),
        ("_x.csv", ""),
        (" chinese_x.csv", " chinese"),
    ],
)
def test_key_category(spark, key, category):
    assert spark.createDataFrame([(key,)], "k string").select(key_category("k")).first()[0] == category


def test_decode_key(spark):
    from urllib.parse import unquote_plus

    keys = ["a+b%281%29.csv", "%E6%99%B4_x.csv", "bad%zz+x.csv", "tail%", "%e6%99%b4+%2B.csv", "%FF_x"]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string").select(decode_key("k")).collect()]
    assert got == [unquote_plus(k) for k in keys]
    assert spark.createDataFrame([(None,)], "k string").select(decode_key("k")).first()[0] is None


def test_multiset_difference_is_not_anti_join(spark):
    left = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "v int")
    right = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    got = Counter(r.v for r in setops.except_all(left, right).collect())
    assert got == Counter([1, 1, None, 2])
    sql = Counter(r.v for r in setops.sql_except_all(spark, left, right).collect())
    assert sql == got


small = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])), max_size=12)


@settings(max_examples=15, deadline=None)
@given(batch=small, table=small)
def test_bag_properties(spark, batch, table):
    schema = "artist_name string, popularity int, language_category string"
    b = spark.createDataFrame([(n, p, "k") for n, p in batch], schema)
    t = spark.createDataFrame([(n, p, "k") for n, p in table], schema)
    new = setops.new_rows(b, t, ignore=[])
    want = Counter(batch) - Counter(table)
    assert Counter((r[0], r[1]) for r in new.collect()) == want
    grown = t.unionByName(new)
    assert setops.new_rows(b, grown, ignore=[]).count() == 0
    merged = setops.merge_distinct(b, t, ignore=[])
    assert Counter((r[0], r[1]) for r in merged.collect()) == Counter(set(batch) | set(table))
    again = setops.merge_distinct(b, merged, ignore=[])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_ordinals_are_dense_and_unique(spark):
    from lander.plans.loads import with_ordinal

    df = spark.range(0, 500, 1, 6).selectExpr("id % 17 as k", "id")
    got = sorted(r.ordinal for r in with_ordinal(df, ["k", "id"]).collect())
    assert got == list(range(500))


def test_notification_bodies(spark):
    from lander.sources.notifications import notification_records

    # Made-up notification bodies: valid, pretty-printed, trailing text, truncated, empty.
    rec = '{"s3": {"bucket": {"name": "b"}, "object": {"key": "k_1.csv", "size": 5}}}'
    bodies = [
        '{"Records": [%s]}' % rec,
        '{\n  "Records": [\n    %s\n  ]\n}\n' % rec,
        '{"Records": [%s]} trailing' % rec,
        '{"Records": [%s' % rec,
        "",
        '{"Records": []}',
    ]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "message_id bigint, received_at timestamp, body string")
    got = sorted((r.message_id, r.bucket, r.object_size) for r in notification_records(df).collect())
    assert got == [(0, "b", 5), (1, "b", 5)]


def test_only_one_whole_json_object_is_a_body(spark):
    from lander.sources.notifications import parse_body

    good = ['{"Records": []}', ' {"Records": [{"eventName": "x"}]}\n', '{"Event": "test"}']
    bad = ["", "{", "{'Records': []}", '{"Records": NaN}', '{"Records": []} {"Records": []}', '{"Records": []}, {}',
           '{"Records": [{"eventName": "x"}', '{"Records": [{"s3": {}}', "[]", "1", '{"Records": []} x', None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "i int, body string")
    parsed = [r.i for r in df.where(parse_body("body").isNotNull()).collect()]
    assert sorted(parsed) == [0, 1, 2]
