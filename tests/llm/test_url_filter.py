"""URL rules and the list of unwanted pages against plain Python."""

from pyspark.sql import functions as F

from parkcast.llm.url_filter import HOST_RULES, canonical_url, filter_urls

URLS = [
    "http://a.com/x", "http://a.com", "https://Example.COM/en/1", "https://www.example.com/en/1?x", "http://blog.www.example.com/en/", "http://notexample.com/en/1",
    "http://x.net/es/1", "http://x.net/es", "http://net/fr/#a", "http://x.org/1.html", "ftp://u://b.net/fr/", "x.net/es/1", "", None, "http://İ.org/É?q#f", "http://q.net?/es/", "http://x.org/\n/a",
]


def plain(url, listed):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end : min([k for k, c in enumerate(rest) if c in "?#" and k >= end], default=len(rest))]
    fits = [r for r in HOST_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, HOST_RULES[rule] if rule else "block" if url in listed else "allow"


def test_matches_plain_python(spark):
    rows = [(i, u) for i, u in enumerate([*URLS, *(f"http://h{i % 7}.org/p{i}" for i in range(3000))])]
    listed = {u for i, u in rows[len(URLS) :] if i % 10 == 0} | {"http://a.com/x", "http://x.org/1.html"}
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("listed", F.lit("clash"))
    got = filter_urls(pages, spark.createDataFrame([(u,) for u in [*listed, None]], "url string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(u, listed) for i, u in rows}
    assert {r.verdict for r in filter_urls(pages, spark.createDataFrame([], "url string")).filter("rule is null").collect()} == {"allow"}


def test_canonical_urls(spark):
    same = ["https://www.a.org/x/", "http://A.org/x.html#top", "http://m.a.org/x?utm_source=feed", "http://a.org/x?ref=1"]
    other = ["http://a.org/x?page=2", "http://a.org/X"]
    got = spark.createDataFrame([(u,) for u in same + other], "url string").select(canonical_url(F.col("url"))).collect()
    assert len({r[0] for r in got[:4]}) == 1 and len({r[0] for r in got}) == 3
