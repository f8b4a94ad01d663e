"""Each job's rows against the brute-force model, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import model as M
from lander.jobs import notices, objects, reconcile, scans, table

ARTIST = M.PAYLOAD + ["language_category", "ingest_datetime"]
IDENT = M.PAYLOAD + ["language_category"]


@pytest.fixture(scope="module")
def t(root):
    return {n: M.load(root, n) for n in ("landing_objects", "landing_lines", "notification_messages", "stored_artists")}


def got(df, cols=None):
    cols = cols or df.columns
    return M.bag([tuple(r[c] for c in cols) for r in df.collect()])


def test_csv_scan_typed(spark, root, t):
    exp = M.bag((r[0], r[3], *r[4:]) for r in M.typed(t["landing_lines"]))
    assert got(scans.csv_scan_typed(spark, root)) == exp


def test_rename_index(spark, root, t):
    df = scans.rename_index(spark, root)
    assert df.columns[2] == "row_id"
    exp = M.bag((r[0], r[3], *r[4:]) for r in M.typed(t["landing_lines"]))
    assert got(df) == exp


def _artist_files(lines):
    heads = {}
    for r in lines[lines.line_no == 0].itertuples():
        h = r.line[:-1] if r.line.endswith("\r") else r.line
        heads[r.object_id] = h[1:] if h.startswith("\ufeff") else h
    ids = {k for k, v in heads.items() if v == M.HEADER}
    return lines[lines.object_id.isin(ids)]


def test_csv_scan_untyped(spark, root, t):
    recs = M.records(_artist_files(t["landing_lines"]))
    exp = M.bag(
        (oid, ln, *[(f[i] if i < len(f) and f[i] != "" else None) for i in range(14)])
        for oid, _, _, ln, f, _ in recs
    )
    assert got(scans.csv_scan_untyped(spark, root)) == exp


def test_csv_scan_inferred(spark, root, t):
    recs = M.records(_artist_files(t["landing_lines"]))
    cols = defaultdict(list)
    for *_, f, _ in recs:
        for i in range(14):
            if i < len(f) and f[i] != "":
                cols[i].append(f[i])

    def fits(v, ty):
        if ty in ("int", "bigint"):
            if not M.re.fullmatch(r"[+-]?[0-9]+", v):
                return False
            bits = 31 if ty == "int" else 63
            return -(2**bits) <= int(v) < 2**bits
        if ty == "double":
            return bool(M.re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v))
        return v.lower() in ("true", "false")

    exp = []
    for i, name in enumerate(["_c0"] + M.PAYLOAD):
        vals = cols[i]
        chosen = next((ty for ty in ("int", "bigint", "double", "boolean") if vals and all(fits(v, ty) for v in vals)), "string")
        exp.append((i, name, chosen))
    assert got(scans.csv_scan_inferred(spark, root)) == M.bag(exp)


def test_sanitize_names(spark, root, t):
    lines = t["landing_lines"]
    exp = []
    for r in lines[lines.line_no == 0].itertuples():
        h = r.line[:-1] if r.line.endswith("\r") else r.line
        h = h[1:] if h.startswith("\ufeff") else h
        for i, raw in enumerate(h.split(",")):
            exp.append((r.object_id, i, raw, M.re.sub(r"[ ()]", "_", raw.strip(' "'))))
    assert got(scans.sanitize_names(spark, root)) == M.bag(exp)


def test_row_count(spark, root, t):
    assert got(scans.row_count(spark, root)) == M.bag([(len(t["landing_lines"]),)])


def test_notification_scan(spark, root, t):
    exp = [
        (mid, i, M.dig(r, "s3", "bucket", "name"), M.dig(r, "s3", "object", "key"),
         M.dig(r, "s3", "object", "size"), M.dig(r, "s3", "object", "sequencer"),
         r.get("eventName") if isinstance(r, dict) else None, M.event_time(r.get("eventTime") if isinstance(r, dict) else None))
        for mid, _, i, r in M.body_records(t["notification_messages"])
    ]
    assert got(scans.notification_scan(spark, root)) == M.bag(exp)


def test_stored_views(spark, root, t):
    s = t["stored_artists"]
    assert got(table.select_columns(spark, root)) == M.bag(M.rows_of(s, ["language_category"]))
    assert got(table.drop_columns(spark, root)) == M.bag(M.rows_of(s, IDENT))
    assert got(table.filter_equals(spark, root), ARTIST) == M.bag(M.rows_of(s[s.language_category == "korean"], ARTIST))
    assert got(table.distinct_values(spark, root)) == M.bag({(c,) for c in s.language_category})
    cutoff = dt.datetime(2026, 4, 1)
    assert got(table.sql_view(spark, root), ARTIST) == M.bag(M.rows_of(s[s.ingest_datetime >= cutoff], ARTIST))


def test_sort_and_preview(spark, root, t):
    s = t["stored_artists"]
    rows = [r["artist_name"] for r in table.sort_rows(spark, root).collect()]
    names = [n for n in s.artist_name]
    key = lambda n: (n is not None, (n or "").encode("utf-8"))
    assert rows == sorted(names, key=key)
    top = [r["artist_name"] for r in table.preview_top(spark, root).collect()]
    k = sorted([n for n in s[s.language_category == "korean"].artist_name], key=key)[:20]
    assert top == k
    lim = table.limit_rows(spark, root).collect()
    assert len(lim) == min(25, len(s))
    assert not (M.bag(tuple(r[c] for c in ARTIST) for r in lim) - M.bag(M.rows_of(s, ARTIST)))


def _sets(s):
    a = s[s.language_category == "korean"]
    b = s[s.popularity.notna() & (s.popularity >= 90)]
    return a, b


def test_unions(spark, root, t):
    a, b = _sets(t["stored_artists"])
    ra, rb = M.rows_of(a, ARTIST), M.rows_of(b, ARTIST)
    assert got(table.union_all(spark, root), ARTIST) == M.bag(ra + rb)
    assert got(table.union_distinct(spark, root), ARTIST) == Counter(set(M.bag(ra + rb)))


def _hot_batch(t):
    oid = M.latest_version(t["landing_objects"], "landing-east-01", "korean_top100_artist.csv")
    lines = t["landing_lines"]
    rows = M.typed(lines[lines.object_id == oid])
    return [tuple(r[5:]) + ("korean",) for r in rows]


def _minus(a: Counter, b: Counter) -> Counter:
    return Counter({k: v - b.get(k, 0) for k, v in a.items() if v - b.get(k, 0) > 0})


def test_except_all(spark, root, t):
    s = t["stored_artists"]
    stored = M.bag(M.rows_of(s[s.language_category == "korean"], IDENT))
    assert got(table.except_all(spark, root), IDENT) == _minus(stored, M.bag(_hot_batch(t)))


def test_new_rows_both_forms(spark, root, t):
    exp = _minus(M.bag(_hot_batch(t)), M.bag(M.rows_of(t["stored_artists"], IDENT)))
    assert got(table.new_rows(spark, root), IDENT) == exp
    assert got(table.sql_except_all(spark, root), IDENT) == exp


def test_merge_distinct(spark, root, t):
    allrows = M.bag(_hot_batch(t) + M.rows_of(t["stored_artists"], IDENT))
    assert got(table.merge_distinct(spark, root), IDENT) == Counter(set(allrows))


def test_table_rewrites(spark, root, t):
    s = t["stored_artists"]
    assert got(table.parquet_overwrite(spark, root), ARTIST) == M.bag(M.rows_of(s[s.language_category == "korean"], ARTIST))
    assert got(table.table_snapshot(spark, root), ARTIST) == M.bag(M.rows_of(s, ARTIST))
    assert got(table.restore_from_snapshot(spark, root), ARTIST) == M.bag(M.rows_of(s, ARTIST))


def test_object_tags(spark, root, t):
    o = t["landing_objects"]
    cols = list(o.columns)
    assert got(objects.add_literal(spark, root)) == M.bag(r + ("landing",) for r in M.rows_of(o, cols))
    stamp = dt.datetime(2026, 7, 1)
    assert got(objects.stamp_ingest_time(spark, root)) == M.bag(r + (stamp,) for r in M.rows_of(o, cols))
    assert got(objects.key_category(spark, root)) == M.bag((r.object_id, r.object_key, M.category(r.object_key)) for r in o.itertuples())
    assert got(objects.object_uri(spark, root)) == M.bag((r.object_id, f"s3a://{r.bucket}/{r.object_key}") for r in o.itertuples())


def test_json_encode_round_trip(spark, root, t):
    import json

    o = t["landing_objects"].set_index("object_id")
    for r in objects.json_encode(spark, root).collect():
        text = r["object_json"]
        assert text == json.dumps(json.loads(text), ensure_ascii=False, separators=(",", ":"))
        parsed = json.loads(text)
        src = o.loc[r["object_id"]]
        want = {"key": src.object_key, "size": int(src.size_bytes), "eTag": src.etag, "sequencer": src.sequencer}
        assert parsed == {k: v for k, v in want.items() if v is not None}
        assert list(parsed) == [k for k in ("key", "size", "eTag", "sequencer") if k in parsed]


def test_inventory_and_versions(spark, root, t):
    o = t["landing_objects"]
    exp = []
    for (b, k), g in o.groupby(["bucket", "object_key"]):
        best = g.sort_values(["sequencer", "object_id"]).iloc[-1]
        exp.append((b, k, best.object_id, best.size_bytes, best.last_modified, len(g)))
    assert got(objects.latest_object_version(spark, root)) == M.bag(exp)
    inv = []
    o2 = o.assign(category=o.object_key.map(M.category))
    for (b, c), g in o2.groupby(["bucket", "category"]):
        inv.append((b, c, g.object_key.nunique(), len(g), int(g.size_bytes.sum()), int((g.size_bytes == 0).sum()), g.last_modified.max()))
    assert got(objects.landing_inventory_by_category(spark, root)) == M.bag(inv)


def test_header_check(spark, root, t):
    o, lines = t["landing_objects"], t["landing_lines"]
    exp = []
    for r in o.itertuples():
        g = lines[lines.object_id == r.object_id]
        h0 = g[g.line_no == 0].line
        if len(h0):
            h = h0.iloc[0]
            h = h[:-1] if h.endswith("\r") else h
            h = h[1:] if h.startswith("\ufeff") else h
            fields = len(next(M.csv.reader([h]), []))
            ok = h == M.HEADER
        else:
            fields, ok = 0, False
        data = sum(1 for x in g[g.line_no >= 1].line if (x[:-1] if x.endswith("\r") else x) != "")
        exp.append((r.object_id, r.bucket, r.object_key, ok, fields, data))
    assert got(objects.header_check(spark, root)) == M.bag(exp)


def _records(t):
    return M.body_records(t["notification_messages"])


def test_first_and_nth_record(spark, root, t):
    msgs = t["notification_messages"]
    by_msg = defaultdict(dict)
    for mid, _, i, r in _records(t):
        by_msg[mid][i] = r
    for idx, fn in ((0, notices.json_extract), (1, notices.nested_access)):
        exp = []
        for mid in msgs.message_id:
            r = by_msg.get(mid, {}).get(idx)
            exp.append((mid, M.dig(r, "s3", "bucket", "name"), M.dig(r, "s3", "object", "key")))
        assert got(fn(spark, root)) == M.bag(exp)


def test_handle_object_created(spark, root, t):
    recs = defaultdict(list)
    recv = {}
    for mid, at, i, r in _records(t):
        recs[mid].append(r)
        recv[mid] = at
    exp = []
    for mid, rs in recs.items():
        r = rs[0]
        exp.append((mid, recv[mid], M.dig(r, "s3", "bucket", "name"), M.dig(r, "s3", "object", "key"),
                    M.dig(r, "s3", "object", "size"), M.dig(r, "s3", "object", "sequencer"), r.get("eventName"),
                    M.event_time(r.get("eventTime")), len(rs)))
    assert got(notices.handle_object_created(spark, root)) == M.bag(exp)


def _flat(t):
    out = []
    for mid, at, i, r in _records(t):
        key = M.dig(r, "s3", "object", "key")
        out.append(dict(mid=mid, at=at, i=i, bucket=M.dig(r, "s3", "bucket", "name"), raw=key,
                        key=M.decoded(key), seq=M.dig(r, "s3", "object", "sequencer"),
                        name=r.get("eventName") if isinstance(r, dict) else None,
                        et=M.event_time(r.get("eventTime") if isinstance(r, dict) else None)))
    return out


def test_dedupe_notifications(spark, root, t):
    groups = defaultdict(list)
    for f in _flat(t):
        groups[(f["bucket"], f["key"], f["seq"], f["name"])].append(f)
    exp = []
    for k, fs in groups.items():
        first = min(fs, key=lambda f: (f["at"], f["mid"]))
        exp.append((*k, len(fs), min(f["at"] for f in fs), max(f["at"] for f in fs), first["mid"]))
    assert got(notices.dedupe_notifications(spark, root)) == M.bag(exp)


def test_matching(spark, root, t):
    o = t["landing_objects"]
    versions = {(r.bucket, r.object_key, r.sequencer): r.object_id for r in o.itertuples()}
    flat = _flat(t)
    named = Counter()
    orphans = []
    for f in flat:
        oid = versions.get((f["bucket"], f["key"], f["seq"]))
        if oid is None:
            orphans.append((f["mid"], f["i"], f["bucket"], f["key"], f["seq"], f["name"]))
        else:
            named[oid] += 1
    assert got(notices.orphan_notifications(spark, root)) == M.bag(orphans)
    cols = list(o.columns)
    assert got(notices.unnotified_objects(spark, root)) == M.bag(r for r in M.rows_of(o, cols) if named[r[0]] == 0)
    idx = o.set_index("object_id")
    exp = [(oid, idx.loc[oid].bucket, idx.loc[oid].object_key, n) for oid, n in named.items() if n >= 2]
    assert got(notices.reloaded_objects(spark, root)) == M.bag(exp)


def test_record_reports(spark, root, t):
    flat = _flat(t)
    ign = [(f["mid"], f["i"], f["bucket"], f["raw"], f["seq"], f["at"]) for f in flat if f["i"] >= 1]
    assert got(notices.ignored_records(spark, root)) == M.bag(ign)
    mism = [(f["mid"], f["i"], f["raw"], M.category(f["raw"]), M.category(f["key"]))
            for f in flat if f["raw"] is not None and M.category(f["raw"]) != M.category(f["key"])]
    assert got(notices.key_encoding_mismatch(spark, root)) == M.bag(mism)
    days = defaultdict(list)
    for f in flat:
        if f["et"] is not None:
            days[f["et"].date()].append((f["at"] - f["et"]).total_seconds())
    exp = [(d, len(v), sum(1 for x in v if x > 3600), max(v)) for d, v in days.items()]
    res = notices.notification_delay_daily(spark, root).collect()
    assert {r[0]: (r[1], r[2]) for r in res} == {d: (n, late) for d, n, late, _ in exp}
    for r in res:
        assert abs(r[3] - dict((d, m) for d, _, _, m in exp)[r[0]]) < 1e-3


def test_stored_audits(spark, root, t):
    s = t["stored_artists"]
    rows = M.rows_of(s, ARTIST)
    cats = defaultdict(list)
    for r in rows:
        cats[r[13]].append(r)
    exp = [(c, len(v), len({r[14] for r in v}), max(r[14] for r in v)) for c, v in cats.items()]
    assert got(table.inspect_categories(spark, root)) == M.bag(exp)
    loads_ = defaultdict(list)
    for r in rows:
        loads_[(r[13], r[14])].append(r)
    exp = [(c, ts, len(v), len({r[3] for r in v if r[3] is not None}), sum(1 for r in v if r[0] is None)) for (c, ts), v in loads_.items()]
    assert got(table.rows_per_load(spark, root)) == M.bag(exp)
    dup = defaultdict(list)
    for r in rows:
        dup[tuple(M.norm(x) for x in r[:14])].append(r[14])
    exp = [(*k, len(v), len(set(v))) for k, v in dup.items() if len(v) >= 2]
    assert got(table.duplicate_stored_rows(spark, root)) == M.bag(exp)
    latest = {c: max(r[14] for r in v) for c, v in cats.items()}
    assert got(table.latest_load_rows(spark, root), ARTIST) == M.bag(r for r in rows if r[14] == latest[r[13]])


def test_latest_artist_state(spark, root, t):
    rows = M.rows_of(t["stored_artists"], ARTIST)
    keyed = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            keyed[(r[13], r[3])].append(r)

    def order(r):
        return tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in r[:13])

    exp = []
    for k, v in keyed.items():
        top = max(r[14] for r in v)
        best = min((r for r in v if r[14] == top), key=order)
        exp.append((*best, len({r[14] for r in v})))
    assert got(table.latest_artist_state(spark, root)) == M.bag(exp)


def test_estimates(spark, root, t):
    s = t["stored_artists"]
    for r in table.approx_distinct_artists(spark, root).collect():
        exact = s[s.language_category == r[0]].artist_link.nunique()
        assert abs(r[1] - exact) <= 0.05 * exact
    for r in table.approx_popularity_quantiles(spark, root).collect():
        vals = sorted(s[(s.language_category == r[0]) & s.popularity.notna()].popularity)
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), r[1:]):
            if n == 0:
                assert v is None
                continue
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    n = len(s)
    counts = s.artist_link.value_counts()
    res = {r[0]: r[1] for r in table.approx_frequent_artists(spark, root).collect()}
    for link, c in counts.items():
        if c >= 0.001 * n:
            assert abs(res[link] - c) <= 0.05 * c
    for link in res:
        assert counts[link] >= 0.0005 * n
    sample = table.sample_stored_rows(spark, root).collect()
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(len(sample) - 0.01 * n) <= 4 * sd + 1
    assert not (M.bag(tuple(r[c] for c in ARTIST) for r in sample) - M.bag(M.rows_of(s, ARTIST)))


def test_validate_landing_rows(spark, root, t):
    exp = []
    for oid, _, _, ln, f, _ in M.records(t["landing_lines"]):
        bad = []
        for i, name in enumerate(M.LANDING):
            v = f[i] if i < len(f) else None
            if v not in (None, "") and M.typed_value(name, v) is None and (name in M.INTS or name in M.BOOLS):
                bad.append(name)
        if bad or len(f) != 14:
            exp.append((oid, ln, len(f), tuple(bad), len(f) < 14, len(f) > 14))
    res = M.bag((r[0], r[1], r[2], tuple(r[3]), r[4], r[5]) for r in reconcile.validate_landing_rows(spark, root).collect())
    assert res == M.bag(exp)


def test_changed_artists(spark, root, t):
    batch = [r[:13] for r in _hot_batch(t)]
    s = t["stored_artists"]
    stored = M.rows_of(s[s.language_category == "korean"], M.PAYLOAD)
    stored_set = set(M.bag(stored))
    exp = []
    links = defaultdict(list)
    for r in batch:
        if r[3] is not None:
            links[r[3]].append(r)
    for link, rs in links.items():
        same = any(tuple(M.norm(x) for x in r) in stored_set for r in rs)
        n_stored = sum(1 for r in stored if r[3] == link)
        status = "same" if same else "changed" if n_stored else "new"
        exp.append((link, status, len(rs), n_stored))
    assert got(reconcile.changed_artists(spark, root)) == M.bag(exp)


def test_landed_vs_stored_and_share(spark, root, t):
    typed = M.typed(t["landing_lines"])
    o = t["landing_objects"]
    latest = {g.sort_values(["sequencer", "object_id"]).iloc[-1].object_id for _, g in o.groupby(["bucket", "object_key"])}
    s = t["stored_artists"]
    landed, lat = Counter(), Counter()
    for r in typed:
        c = M.category(r[2])
        landed[c] += 1
        if r[0] in latest:
            lat[c] += 1
    stored = Counter(s.language_category)
    cats = set(landed) | set(stored)
    exp = [(c, landed[c], lat[c], stored[c]) for c in cats]
    assert got(reconcile.landed_vs_stored_counts(spark, root)) == M.bag(exp)
    held_set = set(M.bag(M.rows_of(s, IDENT)))
    tot, held = Counter(), Counter()
    for r in typed:
        c = M.category(r[2])
        tot[c] += 1
        if tuple(M.norm(x) for x in (*r[5:], c)) in held_set:
            held[c] += 1
    res = {r[0]: r[1] for r in reconcile.approx_stored_share(spark, root).collect()}
    assert set(res) == set(tot)
    for c in tot:
        assert abs(res[c] - held[c] / tot[c]) <= 0.02


def _loaded(t, oids_with_cat):
    lines = t["landing_lines"]
    out = []
    by_obj = defaultdict(list)
    for r in M.typed(lines):
        by_obj[r[0]].append(r)
    for oid, cat in oids_with_cat:
        out += [tuple(r[5:]) + (cat,) for r in by_obj[oid]]
    return out


def test_unusable_messages(spark, root, t):
    import json

    exp = []
    for m in t["notification_messages"].itertuples():
        try:
            doc = json.loads(m.body)
        except Exception:
            exp.append((m.message_id, m.received_at, "invalid_json"))
            continue
        recs = doc.get("Records") if isinstance(doc, dict) else None
        if not isinstance(recs, list):
            exp.append((m.message_id, m.received_at, "no_records"))
        elif not recs:
            exp.append((m.message_id, m.received_at, "empty_records"))
    assert got(notices.unusable_messages(spark, root)) == M.bag(exp)
