"""Physical plans: filters reach the scan, columns are pruned, no Python on hot paths."""

from __future__ import annotations

import contextlib
import io

from lander.jobs import objects, reconcile, scans, table
from lander.plans.loads import latest_version_id, object_lines
from lander.sources import tables
from lander.sources.landing import landing_records, typed_rows


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_category_filter_reaches_the_scan(spark, root):
    text = plan(table.filter_equals(spark, root))
    assert "PushedFilters: [IsNotNull(language_category), EqualTo(language_category,korean)]" in text


def test_single_column_read(spark, root):
    text = plan(table.select_columns(spark, root))
    assert "ReadSchema: struct<language_category:string>" in text


def test_one_object_is_read_by_id(spark, root):
    objs, lines = tables.landing_objects(spark, root), tables.landing_lines(spark, root)
    oid = latest_version_id(objs, "landing-east-01", "korean_top100_artist.csv")
    text = plan(typed_rows(landing_records(object_lines(lines, [oid]))))
    assert f"EqualTo(object_id,{oid})" in text or f"In(object_id, [{oid}]" in text


def test_typed_records_stay_in_the_jvm(spark, root):
    for df in (scans.csv_scan_typed(spark, root), reconcile.validate_landing_rows(spark, root)):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "from_csv" in text


def test_audits_aggregate_map_side(spark, root):
    text = plan(table.inspect_categories(spark, root))
    assert text.count("HashAggregate") >= 2
    text = plan(objects.latest_object_version(spark, root))
    assert "partial_max_by" in text
