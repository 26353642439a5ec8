import re
from collections import Counter, defaultdict

import pytest

from wharf.llm import url_trust

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block")]
URLS = ["http://a.org/x", "https://b.Example.ORG/es/1?q=/en/", "http://example.org/en/12", "http://badexample.org/en/12",
        "http://x.com/fr/", "http://x.com/de/2#top", "http://com/de/", "http://x.com", "http://x.com?a=/fr/", "no scheme/fr/",
        None, "", "ftp://HÉ.com/FR/", "a://b://c", "http://y.net/1", "http://z.net/\n/2", "://only.com/fr/x"]


def page(*links):
    return "<p>" + "".join(f'<a class=x href="{to}">there</a>' for to in links)


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def plain_rule(host, path):
    fits = [r for r in RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    return max(fits, key=lambda r: len(r[0] + r[1]), default=None)


def test_urls_and_rules(spark):
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(URLS * 2)], "page_id long, url string, html string") \
        .selectExpr("*", "'x' host", "'y' rank", "'z' links")
    rows = url_trust.judge_pages(spark, pages, rounds=1).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        host, path = plain_parts((URLS * 2)[r.page_id])
        rule = plain_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule[0] + rule[1])
        assert r.verdict == (rule[2] if rule else r.verdict) and r.verdict in ("allow", "block")


def plain_ranks(edges, seeds, rounds):
    total = Counter()
    for (a, _), n in edges.items():
        total[a] += n
    ranks = dict(seeds)
    for _ in range(rounds):
        following = defaultdict(float, {h: 0.15 * s for h, s in seeds.items()})
        for (a, b), n in edges.items():
            if a in ranks:
                following[b] += 0.85 * ranks[a] * n / total[a]
        ranks = following
    return ranks


def test_trust_follows_links_and_distrust_runs_back(spark):
    pages = [(1, "http://good.org/", page("http://friend.net/", "//friend.net/2", "/own", "http://other.net/")),
             (2, "http://farm.net/", page("http://bad.com/de/1", "HTTP://Bad.com/de/2", "http://friend.net/")),
             (3, "http://bad.com/de/1", page()), (4, "http://friend.net/", page("http://other.net/")),
             (5, "http://other.net/", None), (6, "http://alone.net/", ""), (7, "http://linker.net/", page("http://farm.net/"))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.host: r for r in url_trust.judge_pages(spark, table).collect()}
    edges = Counter({("good.org", "friend.net"): 2, ("good.org", "other.net"): 1, ("farm.net", "bad.com"): 2,
                     ("farm.net", "friend.net"): 1, ("friend.net", "other.net"): 1, ("linker.net", "farm.net"): 1})
    trust = plain_ranks(edges, {"good.org": 1}, 8)
    distrust = plain_ranks({(b, a): n for (a, b), n in edges.items()}, {"bad.com": 1}, 8)
    for host, r in rows.items():
        assert (r.trust, r.distrust) == pytest.approx((trust.get(host, 0), distrust.get(host, 0)))
    assert {h for h, r in rows.items() if r.verdict == "block"} == {"bad.com", "farm.net", "linker.net"}


def test_ranks_settle_however_far_hosts_are(spark, scratch):
    chain = {(f"h{i}", f"h{i + 1}"): 1 for i in range(12)}
    circle = {("a", "b"): 1, ("b", "a"): 2, ("b", "c"): 1, ("c", "a"): 1}
    edges, seeds = chain | circle, {"h0": 1.0, "a": 0.5}
    links = spark.createDataFrame([(*e, n) for e, n in edges.items()], "source string, target string, links long")
    ranks = url_trust.spread(spark, links, spark.createDataFrame(list(seeds.items()), "host string, rank double"), scratch)
    got = {r.host: r["rank"] for r in ranks.collect()}
    assert got == pytest.approx(plain_ranks(edges, seeds, 300), abs=1e-5)
    assert [got[f"h{i}"] for i in range(13)] == pytest.approx([0.15 * 0.85 ** i for i in range(13)])


def test_more_seeds_take_no_more_rounds(spark, tmp_path):
    taken = []
    for n in (1, 400):
        links = spark.range(n).selectExpr("concat('a', id) source", "concat('b', id) target", "1L links")
        both = links.union(links.select("target", "source", "links"))
        url_trust.spread(spark, both, links.selectExpr("source host", "1D rank"), f"{tmp_path}/{n}")
        taken.append(len(list((tmp_path / str(n)).glob("round=*"))))
    assert taken[0] == taken[1] <= 75


def test_empty_table(spark):
    assert url_trust.judge_pages(spark, spark.createDataFrame([], "page_id long, url string, html string"), rounds=1).count() == 0
