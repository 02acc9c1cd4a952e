"""URL filters against plain-Python rules; the URLs are made up."""

from __future__ import annotations

import itertools
import random

from shoplake.llm import url_rules


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    return host, path


def by_hand(url):
    host, path = parts(url)
    fits = [r for r in url_rules.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_fixed_and_mined_rules(spark):
    rng = random.Random(3)
    hosts = ["example.com", "WWW.Example.com", "m.example.com", "a.net", "net", "com", "b.org", "ads.org", "notexample.com", "É.org"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en', '/es/x', '/fr/', '/win/prize', '/de/a'])}"
            f"{rng.choice(['', '?q=1', '#/en/', '?u=http://x.net/es/'])}" for _ in range(400)]
    urls += [None, "", "nothing", "://", "x://y://z/en/", "http://a.com/en/\n", urls[0]]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    bad = [bool(u) and "ads.org" in u and "/win/" in u for u in urls]
    labelled = spark.createDataFrame(list(zip(urls, bad)), "url string, bad boolean")
    got = {r.row.page_id: r for r in url_rules.judge_urls(pages, labelled).collect()}
    assert len(got) == len(urls)
    blocked = 0
    for i, url in enumerate(urls):
        host, path, rule, verdict = by_hand(url)
        mined = host == "ads.org" and path.startswith("/win/")
        blocked += mined
        assert tuple(got[i][k] for k in ("host", "path", "rule", "verdict")) == (
            host, path, rule, verdict or ("block" if mined else "allow")), url
    assert blocked


def test_a_mined_rule_contains_no_other(spark):
    urls = [(f"http://{h}.org/{a}/{b}", a == "x") for h, a, b in itertools.product("abc", "xyz", "uvw")] * 3
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert [r.tokens for r in rules] == [["path=x"]]


def test_one_or_two_bad_pages_make_no_rule(spark):
    def rules(bad, good):
        urls = [(f"http://bad.org/{i}", True) for i in range(bad)] + [(f"http://good.org/{i}", False) for i in range(good)]
        return [r.tokens for r in url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad boolean")).collect()]

    assert rules(1, 50) == rules(2, 50) == rules(1, 1) == []
    assert rules(3, 50) == [["host=bad.org"]]


def test_long_shared_paths_make_no_combinations(spark):
    """Forty path parts that the same pages share, alone a sign of nothing, and forty that only bad pages have."""
    common, spam = ("/".join(f"{name}{i}" for i in range(40)) for name in ("part", "win"))
    urls = [(f"http://a.org/{common}/{page}", page == "x") for page in "xyz"] * 5
    urls += [(f"http://b.org/{spam}/x", True)] * 3 + [(f"http://c.org/{page}", False) for page in "xxxxxxxxyz"]
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad boolean"))
    found = {tuple(r.tokens) for r in rules.collect()}
    assert found == {("host=b.org",), *((f"path=win{i}",) for i in range(40)), ("host=a.org", "path=x")}
    tests = spark.createDataFrame([(f"http://a.org/{common}/x",), ("http://a.org/y",), ("http://c.org/x",), ("http://d.com/win7",)],
                                  "url string")
    assert {r.url for r in url_rules.match_rules(tests, rules).collect()} == {f"http://a.org/{common}/x", "http://d.com/win7"}


def test_mined_rules_equal_a_search_of_all_combinations(spark):
    rng = random.Random(8)
    urls = []
    for _ in range(300):
        parts = [p for p in "abcde" if rng.random() < 0.5]
        urls.append(("http://x/" + "/".join(parts), rng.random() < (0.9 if {"a", "b"} <= set(parts) else 0.2)))
    got = {frozenset(r.tokens): r.confidence
           for r in url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad boolean")).collect()}
    sets = [({"host=x", *(f"path={p}" for p in u[9:].split("/") if p)}, bad) for u, bad in urls]
    share, want = sum(bad for _, bad in sets) / len(sets), {}
    for size in range(1, 7):
        for rule in itertools.combinations(["host=x", *(f"path={p}" for p in "abcde")], size):
            met = [bad for tokens, bad in sets if tokens >= set(rule)]
            if sum(met) >= 3 and sum(met) / len(met) >= max(0.6, 1.5 * share) and not any(r <= set(rule) for r in want):
                want[frozenset(rule)] = sum(met) / len(met)
    assert got.keys() == want.keys() and len(want) > 0
    assert all(abs(got[r] - want[r]) < 1e-9 for r in want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string, bad boolean")
    some = spark.createDataFrame([(1, "http://a.org/", False)], "page_id long, url string, bad boolean")
    assert url_rules.judge_urls(none, some).count() == 0
    assert [r.verdict for r in url_rules.judge_urls(some, none).collect()] == ["allow"]
