"""URL rules on odd URLs, and the character models on held-out ones."""

import math
import random
import zlib
from collections import Counter

from lander.llm import url_filter as U


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:cut], rest[cut:]
    end = min([tail.find(c) for c in "?#" if c in tail], default=len(tail))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), tail[:end]


def test_parts_and_rules(spark):
    urls = {
        "http://a.example.net/en/1?x#y": "example.net/en/", "HTTP://Example.NET/en": "net/", "http://xexample.net/en/": "net/",
        "https://example.com/de/": "example.com/de/", "https://example.com/de": None, "http://a.org/fr/://b.net/": "org/fr/",
        "http://net": None, "http://net/": "net/", "://ÀB.net/q": "net/", "no scheme.net/": None, None: None, "": None,
        "http://a.net?b/": None, "http://a\nb.net/c\nd": "net/",
    }
    rows = [(i, u, "clash") for i, u in enumerate(urls)] * 2
    got = U.filter_urls(spark.createDataFrame(rows, "page_id long, url string, rule string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path) == parts(r.url) and r.rule == urls[r.url], r.url
        assert r.verdict in ("allow", "block")


def test_models_separate_held_out_urls(spark):
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(9))
    good, bad = [word("abcde") for _ in range(400)], [word("uvwxy") for _ in range(400)]
    ruled = [f"http://example.net/en/{w}" for w in good[:300]] + [f"http://example.com/de/{w}" for w in bad[:300]]
    free = [f"http://site.io/xx/{w}" for w in good[300:] + bad[300:]]
    table = spark.createDataFrame([(u,) for u in ruled + free], "url string")
    got = {r.url: r.verdict for r in U.filter_urls(table).collect()}
    right = sum(got[u] == ("allow" if i < 100 else "block") for i, u in enumerate(free))
    assert right >= 180


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([("http://a.io/",), (None,)], "url string")
    assert {r.verdict for r in U.filter_urls(table).collect()} == {"allow"}
    assert U.filter_urls(table.limit(0)).count() == 0


def test_exact_counts_however_many_grams(spark):
    rng = random.Random(8)
    word = lambda: "".join(chr(rng.randint(97, 122)) for _ in range(40))
    urls = [f"http://example.{'net/en' if i % 2 else 'com/de'}/{word()}" for i in range(3000)] + ["http://free.io/é🙂/x", ""]
    got = {r.url: r.margin for r in U.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    seen = [Counter(), Counter()]
    places = lambda u: [("\x02" * 5 + u + "\x03")[i : i + 6] for i in range(len(u) + 1)]
    for i, u in enumerate(urls[:3000]):
        if zlib.crc32(u.encode()) % U.FOLDS:
            for gram in places(u):
                seen[i % 2].update((k, part) for k in range(6) for part in (gram[5 - k :], gram[5 - k : 5] + "\0"))
    assert len(seen[0]) > 1 << 17

    def margin(u):
        total = 0
        for gram in places(u):
            for sign, counts in zip((-1, 1), seen):
                p = 1 / 128
                for k in range(6):
                    p = (counts[k, gram[5 - k :]] + U.SUPPORT * p) / (counts[k, gram[5 - k : 5] + "\0"] + U.SUPPORT)
                total += sign * math.log(p)
        return total / (len(u) + 1)

    shift = got[""] - margin("")
    assert all(abs(got[u] - margin(u) - shift) < 1e-9 for u in urls[::50] + urls[-2:])
