"""Load times of rows, and both sides of a load with quarantine, on small made-up files."""

from __future__ import annotations

import datetime as dt

from lander.plans import loads, store
from lander.schemas import LANDING_LINES_SCHEMA

GOOD = "1,A,5,7,l,[],t,b,1,2020,9,true,u,v"


def landed(spark, files):
    rows = [(i, "b", key, n, text) for i, (key, texts) in enumerate(files.items()) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, LANDING_LINES_SCHEMA)


def times(table):
    return sorted((r.artist_name, r.language_category, r.ingest_datetime) for r in table.collect())


def test_a_load_has_one_time_and_leaves_stored_rows_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    start = dt.datetime(2026, 5, 1, 12)
    first = times(loads.load_all_landed(landed(spark, {"k_a": ["h", "1,A"], "j_b": ["h", "1,B"]}), path, start))
    assert [r[:2] for r in first] == [("A", "k"), ("B", "j")] and len({r[2] for r in first}) == 1
    later = times(loads.load_all_landed(landed(spark, {"k_a": ["h", "1,C"]}), path, start + dt.timedelta(days=1)))
    assert later[:2] == first and later[2][2] - first[0][2] == dt.timedelta(days=1)


def test_each_record_is_loaded_or_quarantined(spark, tmp_path):
    # One good record, one with a quoted line break, then a wrong type, a short and a long one.
    lines = ["h", GOOD, GOOD.replace("1,A", '2,"A\nB"').split("\n")[0], 'B",5,7,l,[],t,b,1,2020,9,true,u,v', GOOD.replace(",5,", ",five,"), "4,D", GOOD + ",x", ""]
    result = loads.quarantine_load(landed(spark, {"k_a": lines}), str(tmp_path / "t"), str(tmp_path / "q"))
    assert [r[:2] for r in times(result.table)] == [("A", "k"), ("A\nB", "k")]
    assert sorted((r.line_no, r.reason) for r in result.quarantine.collect()) == [(4, "type"), (5, "field_count"), (6, "field_count")]
    assert store.read_table(spark, str(tmp_path / "q")).count() == 3
