"""Judge URLs by rules for hosts and paths, and by a list of unwanted pages.

The list may be long, so its canonical URLs go into a blocked Bloom filter:
each sets eight bits in one 256-bit block. The blocks are few enough to be sent
to every task. URLs whose bits are all set are joined with the list itself,
which removes the filter's false hits; all others never leave their task.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkcast.llm.blocks import stored

#: Words of 32 bits in a block, listed URLs for each block, and most blocks (about 50 MB when sent).
WORDS, URLS_PER_BLOCK, MOST_BLOCKS = 8, 24, 1 << 19

#: Verdicts for hosts with their subdomains and for paths that begin so; the longest that fits decides.
HOST_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Leaves out the scheme, ``www.`` and ``m.``, fragments, tracking parameters,
    ``.html`` and slashes at the end of the path. Null for what has no host.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/|\.html?)+$", "")
    query = F.split(F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit("")), "&")
    telling = F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike("^(utm_[a-z]+|ref|fbclid|gclid)=")))
    query = F.when(F.size(telling) > 0, F.concat(F.lit("?"), F.array_join(telling, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, path, query))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a few rules ``host/path`` that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _bits(url: Column) -> list[Column]:
    """The bit that a URL sets in each word of its block."""
    chosen = F.xxhash64(url, F.lit(1))
    places = [F.shiftright(chosen, 5 * k).bitwiseAND(F.lit(31)) for k in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int")) for place in places]


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def listed_pages(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``listed``: whether the canonical form of ``url`` is among those of ``listed.url``."""
    keys = stored(listed.select(canonical_url(F.col("url")).alias("canonical")).dropna().distinct(), "listed-urls")
    blocks = min(MOST_BLOCKS, keys.count() // URLS_PER_BLOCK + 1)
    bits = [x.alias(f"word{k}") for k, x in enumerate(_bits(F.col("canonical")))]
    bloom = keys.select(_block(F.col("canonical"), blocks).alias("block"), *bits).groupBy("block")
    bloom = F.broadcast(bloom.agg(*[F.bit_or(f"word{k}").alias(f"word{k}") for k in range(WORDS)]))

    rows = pages.withColumn("canonical", canonical_url(F.col("url")))
    rows = rows.withColumn("block", _block(F.col("canonical"), blocks)).join(bloom, "block", "left")
    hits = reduce(Column.__and__, [F.col(f"word{k}").bitwiseAND(x) != 0 for k, x in enumerate(_bits(F.col("canonical")))])
    rows = rows.withColumn("possible", F.coalesce(hits, F.lit(False))).select(*pages.columns, "canonical", "possible")
    exact = rows.filter("possible").join(keys.withColumn("listed", F.lit(True)), "canonical", "left")
    exact = exact.select(*pages.columns, F.coalesce("listed", F.lit(False)).alias("listed"))
    return rows.filter("not possible").select(*pages.columns, F.lit(False).alias("listed")).union(exact)


def filter_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str] = HOST_RULES) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that fits and the ``verdict`` for each ``url``.

    Without a fitting rule a page is blocked if it is listed. A null URL and one
    without ``://`` have an empty host and path and fit no rule; null URLs are
    never listed, and an empty list blocks nothing.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "listed", "canonical", "possible")
    judged = listed_pages(pages, listed).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("listed"), "block").otherwise("allow")))
