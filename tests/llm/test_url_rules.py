"""URL rules against a plain version."""

from __future__ import annotations

import random

from rechargeflow.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"), ("net", "/fr/a", "allow"), ("net", "/fr/ab", "block"),
         ("a.net", "/", "allow"), ("com", "/x", "block")]
TYPES = "host string, path string, verdict string"


def plain(url, rules):
    if url is None or "://" not in url:
        host, path = "", ""
    else:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def check(spark, urls, rules=RULES):
    df = spark.createDataFrame([(n // 2, u, "x", "y") for n, u in enumerate(urls)], "page_id long, url string, host string, key string")
    got = judge_urls(df, spark.createDataFrame(rules, TYPES)).collect()
    want = sorted(((n // 2, *plain(u, rules)) for n, u in enumerate(urls)), key=str)
    assert sorted((tuple(r) for r in got), key=str) == want


def test_verdicts_match_plain_version(spark):
    rng = random.Random(8)
    labels = ["com", "net", "example", "www", "a", "COM", "net.", "é", "", "com\0x", "net\0"]
    urls = [f"{rng.choice(['http', '', 'x://y'])}://{'.'.join(rng.choices(labels, k=rng.randint(0, 4)))}"
            f"{rng.choice(['', '/', '/en/', '/es/x', '/fr/abc?d', '/fr/a#/', '?/en/', '/x/y', '//'])}" for _ in range(1500)]
    urls += [None, "", "no scheme", "http://example.com", "http://www.example.com/en/1", "http://b.a.net/fr/ab"] * 3
    urls += ["http://hot.example.com/en/1"] * 800 + ["http://" + "a." * 20_000 + "com/" + "b" * 50_000]
    check(spark, urls)


def test_no_rules_and_no_urls(spark):
    check(spark, ["http://a.com/", None], [("org", "/", "block")])
    empty = spark.createDataFrame([], TYPES)
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, empty).collect()] == [(1, "a.com", "/", None, "allow")]
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, TYPES)).count() == 0


def test_runs_without_python(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    plan = judge_urls(pages, spark.createDataFrame(RULES, TYPES))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
