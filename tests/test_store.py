"""The table store: first load, appends, schema checks, snapshots, replace, restore."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from lander.plans import store


def _folder():
    return tempfile.mkdtemp(prefix="lander-store-")


def test_create_then_append_adds_exactly_the_batch(spark):
    path = os.path.join(_folder(), "t")
    a = spark.createDataFrame([(1, "x"), (1, "x")], "n int, s string")
    assert store.append_or_create(a, path).count() == 2
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    out = store.append_or_create(b, path)
    assert sorted(map(tuple, out.collect())) == [(1, "x"), (1, "x"), (2, "y")]
    assert out.columns == ["n", "s"]


def test_schema_mismatch_is_rejected_before_writing(spark):
    path = os.path.join(_folder(), "t")
    store.append_or_create(spark.createDataFrame([(1,)], "n int"), path)
    with pytest.raises(store.SchemaMismatch):
        store.append_or_create(spark.createDataFrame([(1, "x")], "n int, extra string"), path)
    with pytest.raises(store.SchemaMismatch):
        store.append_or_create(spark.createDataFrame([("1",)], "n string"), path)
    assert store.read_table(spark, path).count() == 1


def test_snapshot_is_independent_of_later_writes(spark):
    base = _folder()
    path, snap = os.path.join(base, "t"), os.path.join(base, "snap")
    store.append_or_create(spark.createDataFrame([(1,)], "n int"), path)
    store.table_snapshot(spark, path, snap)
    store.append_or_create(spark.createDataFrame([(2,)], "n int"), path)
    assert [r.n for r in store.read_table(spark, snap).collect()] == [1]
    with pytest.raises(ValueError):
        store.table_snapshot(spark, path, path)


def test_replace_refuses_to_read_the_table_it_replaces(spark):
    path = os.path.join(_folder(), "t")
    store.append_or_create(spark.createDataFrame([(1,), (2,)], "n int"), path)
    with pytest.raises(ValueError):
        store.parquet_overwrite(store.read_table(spark, path).where("n = 1"), path)
    assert store.read_table(spark, path).count() == 2


def test_replace_and_restore(spark):
    base = _folder()
    path, snap = os.path.join(base, "t"), os.path.join(base, "snap")
    store.append_or_create(spark.createDataFrame([(1,), (2,)], "n int"), path)
    copy = store.table_snapshot(spark, path, snap)
    out = store.parquet_overwrite(copy.where(F.col("n") == 2), path)
    assert [r.n for r in out.collect()] == [2]
    store.append_or_create(spark.createDataFrame([(9,)], "n int"), path)
    restored = store.restore_from_snapshot(spark, path, snap)
    assert sorted(r.n for r in restored.collect()) == [1, 2]


def _numbers(df):
    return sorted(r.n for r in df.collect())


def _frame(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "n int")


@pytest.mark.parametrize("plain", [True, False])
def test_replace_that_stops_half_way_loses_nothing(spark, monkeypatch, plain):
    path = os.path.join(_folder(), "t")
    (store.write_new if plain else store.append_or_create)(_frame(spark, 1, 2), path)
    # A process can end while it writes the new contents, or before it names them.
    broken = _frame(spark, 3).withColumn("n", F.raise_error(F.lit("made-up fault")).cast("int"))
    with pytest.raises(Exception, match="made-up fault"):
        store.replace_contents(broken, path)
    with monkeypatch.context() as m:
        m.setattr(store, "_log_entry", lambda *_: (_ for _ in ()).throw(OSError("made-up stop")))
        with pytest.raises(OSError):
            store.replace_contents(_frame(spark, 3), path)
        with pytest.raises(OSError):
            store.append_or_create(_frame(spark, 3), path)
    assert _numbers(store.read_table(spark, path)) == [1, 2]
    assert _numbers(store.append_or_create(_frame(spark, 4), path)) == [1, 2, 4]
    assert _numbers(store.replace_contents(_frame(spark, 5), path)) == [5]


def test_first_load_after_a_move_brings_nothing_back(spark):
    path = os.path.join(_folder(), "t")
    store.write_new(_frame(spark, 1, 2), path)
    assert _numbers(store.replace_contents(_frame(spark, 3), path)) == [3]
    assert os.listdir(os.path.dirname(path)) == ["t"]
    os.rename(path, path + "_moved")
    assert store.read_table(spark, path) is None
    assert _numbers(store.append_or_create(_frame(spark, 9), path)) == [9]
    assert _numbers(store.read_table(spark, path + "_moved")) == [3]


def test_old_versions_do_not_pile_up(spark):
    path = os.path.join(_folder(), "t")
    for n in range(5):
        store.replace_contents(_frame(spark, n), path)
    old = store.replaced_folders(spark, path)
    assert len(old) == 1 and not {*old} & {*store.current_folders(spark, path)}
    shutil.rmtree(old[0].removeprefix("file:"))
    assert _numbers(store.read_table(spark, path)) == [4] and store.replaced_folders(spark, path) == []


def test_rewrite_keeps_loads_that_end_meanwhile(spark):
    path = os.path.join(_folder(), "t")
    store.append_or_create(_frame(spark, 1, 2), path)

    def change(rows):
        store.append_or_create(_frame(spark, 7), path)
        return rows.where("n = 2")

    assert _numbers(store.rewrite(spark, path, change)) == [2, 7]


def test_second_of_two_replaces_fails(spark):
    path = os.path.join(_folder(), "t")
    store.append_or_create(_frame(spark, 1), path)

    def change(rows):
        store.replace_contents(_frame(spark, 8), path)
        return rows

    with pytest.raises(store.ConcurrentReplace):
        store.rewrite(spark, path, change)
    assert _numbers(store.read_table(spark, path)) == [8]


def test_widened_table_takes_narrow_batches(spark):
    path = os.path.join(_folder(), "t")
    store.append_or_create(spark.createDataFrame([(1 << 40,)], "n long"), path)
    assert _numbers(store.append_or_create(_frame(spark, 1), path)) == [1, 1 << 40]


def test_compacting_arranges_rows_for_skipping(spark):
    path = os.path.join(_folder(), "t")
    # Made-up categories that a folder name could not tell apart or keep.
    names = ["", "007", "7", " korean", "Korean", "a/b=c%20", "\u00e9", "e\u0301", None]
    for k in range(3):
        store.append_or_create(spark.createDataFrame([(n, k) for n in names], "c string, k int"), path)
    before = sorted(map(str, store.read_table(spark, path).collect()))
    out = store.compact(spark, path, ["c", "k"], file_bytes=3000)
    assert sorted(map(str, out.collect())) == before
    files = out.select("c", F.input_file_name().alias("f")).groupBy("f").agg(F.min("c"), F.max("c")).collect()
    spans = sorted((lo, hi) for _, lo, hi in files if lo is not None)
    assert 1 < len(files) < 9 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    store.append_or_create(spark.createDataFrame([("x", 1)], "c string, k int"), path)
    assert store.read_table(spark, path).count() == len(before) + 1


def test_compacting_bounds_the_rows_that_one_task_sorts(spark):
    path = os.path.join(_folder(), "t")
    # Made-up rows of 1 KB, 4 MB in all, that compress to a few KB.
    rows = spark.range(4000).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 1000).alias("c"))
    store.append_or_create(rows, path)
    out = store.compact(spark, path, ["k"], file_bytes=1 << 20)
    sizes = [r["count"] for r in out.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and 4 <= len(sizes) <= 5 and max(sizes) < 1500


def test_half_loaded_table_is_found_and_restored(spark):
    base = _folder()
    path, snap = os.path.join(base, "t"), os.path.join(base, "snap")
    store.append_or_create(spark.createDataFrame([(1,)], "n int"), path)
    store.table_snapshot(spark, path, snap)
    store.load_parts([spark.createDataFrame([(2,)], "n int")], path)
    assert store.restore_if_interrupted(spark, path, snap).count() == 2
    bad = spark.createDataFrame([(3,)], "n int").withColumn("n", F.raise_error(F.lit("x")).cast("int"))
    with pytest.raises(Exception, match="x"):
        store.load_parts([spark.createDataFrame([(3,)], "n int"), bad], path)
    assert store.read_table(spark, path).count() == 3
    assert [r.n for r in store.restore_if_interrupted(spark, path, snap).collect()] == [1]
    assert store.restore_if_interrupted(spark, path, snap).count() == 1
