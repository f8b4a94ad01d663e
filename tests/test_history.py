"""History operators and repairs against plain Python, on the small and the odd tables."""

from collections import Counter, defaultdict
from itertools import groupby

import model as M
import pytest

from lander.jobs import reconcile, table

IDENT = M.PAYLOAD + ["language_category"]


def bag(df, cols=None):
    return M.bag([tuple(r[c] for c in cols or df.columns) for r in df.collect()])


@pytest.fixture(scope="module")
def stored(root):
    return [tuple(M.norm(x) for x in r) for r in M.rows_of(M.load(root, "stored_artists"), IDENT + ["ingest_datetime"])]


def test_repeated_loads_go(spark, root, stored):
    by_load = defaultdict(list)
    for r in stored:
        by_load[r[13:]].append(r[:13])
    kept, seen = [], set()
    for (category, at), rows in sorted(by_load.items(), key=lambda x: x[0][1]):
        same = (category, frozenset(Counter(rows).items()))
        if same not in seen:
            seen.add(same)
            kept += [r + (category, at) for r in rows]
    assert len(kept) < len(stored) or len(seen) == len(by_load)
    assert bag(table.remove_repeated_loads(spark, root)) == M.bag(kept)


def test_artist_history(spark, root, stored):
    least = lambda r: [(x is not None, x.encode() if isinstance(x, str) else x or 0) for x in r[:13]]
    sightings = {}
    for r in stored:
        if r[3] is not None:
            key = (r[13], r[3], r[14])
            sightings[key] = min(sightings.get(key, r), r, key=least)
    want = []
    for _, times in groupby(sorted(sightings), key=lambda k: k[:2]):
        spells = []
        for k in times:
            values = sightings[k][:13]
            if spells and spells[-1][0] == values:
                spells[-1][2] += 1
            else:
                spells.append([values, k[2], 1])
        for s, after in zip(spells, [*spells[1:], None]):
            want.append((*s[0], k[0], s[1], after and after[1], s[2]))
    assert bag(table.artist_history(spark, root)) == M.bag(want)


def test_chart_changes(spark, root):
    charts = defaultdict(dict)
    for r in M.typed(M.load(root, "landing_lines")):
        if r[4] is not None and r[8] is not None:
            charts[r[0]][r[8]] = min(r[4], charts[r[0]].get(r[8], r[4]))
    objects = M.load(root, "landing_objects").drop_duplicates("object_id").sort_values(["sequencer", "object_id"])
    last, want = {}, []
    for o in objects.itertuples():
        if now := charts.get(o.object_id):
            before = last.get((o.bucket, o.object_key))
            for link in {*now, *before} if before else ():
                a, b = before.get(link), now.get(link)
                word = "entered" if a is None else "left" if b is None else "up" if b < a else "down" if b > a else "same"
                want.append((o.object_id, link, a, b, word))
            last[o.bucket, o.object_key] = now
    assert want and bag(reconcile.chart_changes(spark, root)) == M.bag(want)
