"""A brute-force, single-process model of the landing rules, for checking the jobs.

Everything here is plain Python over pandas frames read straight from Parquet: the
CSV records come from the standard library's ``csv`` module, JSON from ``json``.
It is slow and only meant for the small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import pandas as pd
import pyarrow.parquet as pq

PAYLOAD = [
    "artist_name", "popularity", "followers", "artist_link", "genres", "top_track",
    "top_track_album", "top_track_popularity", "top_track_release_date",
    "top_track_duration_ms", "top_track_explicit", "top_track_album_link", "top_track_link",
]
LANDING = ["_c0"] + PAYLOAD
INTS = {"_c0", "popularity", "followers", "top_track_popularity", "top_track_duration_ms"}
BOOLS = {"top_track_explicit"}
HEADER = "," + ",".join(PAYLOAD)


def load(root: str, name: str) -> pd.DataFrame:
    df = pq.read_table(f"{root}/{name}.parquet").to_pandas()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def to_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def to_bool(s):
    if s is None:
        return None
    low = s.lower()
    return True if low == "true" else False if low == "false" else None


def typed_value(name, s):
    if s == "":
        s = None
    if name in INTS:
        return to_int(s)
    if name in BOOLS:
        return to_bool(s)
    return s


def records(lines: pd.DataFrame):
    """(object_id, bucket, key, first line_no, fields, raw text) per CSV record."""
    out = []
    for oid, g in lines.groupby("object_id", sort=False):
        g = g.sort_values("line_no")
        bucket, key = g["bucket"].iloc[0], g["object_key"].iloc[0]
        data = [(r.line_no, r.line) for r in g.itertuples() if r.line_no >= 1]
        seen = []

        def feed():
            for ln, line in data:
                seen.append((ln, line))
                yield (line[:-1] if line.endswith("\r") else line) + "\n"

        used = 0
        for fields in csv.reader(feed()):
            chunk = seen[used:]
            used = len(seen)
            if not fields:
                continue
            raw = "\n".join(line for _, line in chunk)
            out.append((oid, bucket, key, chunk[0][0], fields, raw))
    return out


def typed(lines: pd.DataFrame):
    """(object_id, bucket, key, line_no, 14 typed values) per record."""
    rows = []
    for oid, bucket, key, ln, fields, _ in records(lines):
        vals = [typed_value(n, fields[i] if i < len(fields) else None) for i, n in enumerate(LANDING)]
        rows.append((oid, bucket, key, ln, *vals))
    return rows


def category(key: str) -> str:
    return key.split("_")[0]


def body_records(messages: pd.DataFrame):
    """(message_id, received_at, index, record dict) for bodies with a Records array."""
    out = []
    for m in messages.itertuples():
        try:
            doc = json.loads(m.body)
        except Exception:
            continue
        recs = doc.get("Records") if isinstance(doc, dict) else None
        if not isinstance(recs, list):
            continue
        for i, r in enumerate(recs):
            out.append((m.message_id, m.received_at, i, r))
    return out


def dig(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def event_time(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def decoded(key):
    return None if key is None else unquote_plus(key)


def latest_version(objects: pd.DataFrame, bucket: str, key: str) -> int:
    sel = objects[(objects.bucket == bucket) & (objects.object_key == key)]
    best = sel.sort_values(["sequencer", "object_id"]).iloc[-1]
    return int(best.object_id)


def norm(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def rows_of(df: pd.DataFrame, cols: list[str]):
    return [tuple(r) for r in df[cols].itertuples(index=False, name=None)]


def group_counts(rows, key_fn):
    out = defaultdict(int)
    for r in rows:
        out[key_fn(r)] += 1
    return out
