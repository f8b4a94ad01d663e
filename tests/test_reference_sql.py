"""Jobs against the reference SQL kept beside them, run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

import model as M
from lander.jobs import notices, objects, scans, table

CASES = [
    (scans.row_count, scans.LINE_COUNT_SQL),
    (scans.parquet_scan, table.STORED_ROWS_SQL),
    (table.select_columns, table.CATEGORY_COLUMN_SQL),
    (table.drop_columns, table.ROWS_WITHOUT_LOAD_TIME_SQL),
    (table.filter_equals, table.KOREAN_ROWS_SQL),
    (table.distinct_values, table.DISTINCT_CATEGORIES_SQL),
    (table.union_all, table.KOREAN_OR_POPULAR_ALL_SQL),
    (table.union_distinct, table.KOREAN_OR_POPULAR_DISTINCT_SQL),
    (table.sql_view, table.LOADED_SINCE_APRIL_SQL),
    (table.inspect_categories, table.CATEGORY_SUMMARY_SQL),
    (table.rows_per_load, table.LOAD_AUDIT_SQL),
    (table.duplicate_stored_rows, table.DUPLICATE_ROWS_SQL),
    (table.latest_load_rows, table.LATEST_LOAD_ROWS_SQL),
    (table.latest_artist_state, table.CURRENT_ARTIST_ROWS_SQL),
    (table.parquet_overwrite, table.KOREAN_ROWS_SQL),
    (table.table_snapshot, table.STORED_ROWS_SQL),
    (table.restore_from_snapshot, table.STORED_ROWS_SQL),
    (scans.notification_scan, scans.NOTIFICATION_RECORDS_SQL),
    (notices.ignored_records, notices.IGNORED_RECORDS_SQL),
    (notices.json_extract, notices.FIRST_RECORD_FIELDS_SQL),
    (notices.nested_access, notices.SECOND_RECORD_FIELDS_SQL),
    (notices.dedupe_notifications, notices.EVENT_DELIVERIES_SQL),
    (notices.orphan_notifications, notices.UNMATCHED_RECORDS_SQL),
    (notices.unnotified_objects, notices.UNNAMED_OBJECTS_SQL),
    (notices.reloaded_objects, notices.NAMED_TWICE_SQL),
    (notices.key_encoding_mismatch, notices.ENCODING_MISMATCH_SQL),
    (notices.notification_delay_daily, notices.DAILY_DELAY_SQL),
    (notices.handle_object_created, notices.LOAD_ARGUMENTS_SQL),
    (objects.header_check, objects.HEADER_CHECK_SQL),
    (objects.add_literal, objects.TAGGED_OBJECTS_SQL),
    (objects.stamp_ingest_time, objects.STAMPED_OBJECTS_SQL),
    (objects.key_category, objects.KEY_CATEGORIES_SQL),
    (objects.object_uri, objects.OBJECT_URIS_SQL),
    (objects.latest_object_version, objects.LATEST_VERSIONS_SQL),
    (objects.landing_inventory_by_category, objects.INVENTORY_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return M.norm(v)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("landing_objects", "landing_lines", "notification_messages", "stored_artists"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root, job, sql):
    cols, want = duck(root, sql)
    df = job(spark, root)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert M.bag(got) == M.bag(want)
