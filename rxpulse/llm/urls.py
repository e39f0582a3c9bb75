"""Judging page addresses by host rules and a list of canonical URLs.

The list may be far larger than memory, the crawl larger still, and few pages
are on the list. A blocked Bloom filter of the listed URLs (each URL sets bits
in one 256-bit block only) lets most pages pass without touching the list;
only possible hits are joined with it, which removes the false positives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 4
BITS_PER_URL = 12
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that name a visit or a campaign, not a page.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query, fragment or end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query, fragment or end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, closing slash, fragment or tracking; null without a host."""
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(TRACKING))), "&")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule (as ``host/path``) that fits, and its verdict; null where none does.

    Rules are (verdict, host, path). A rule fits its host and all subdomains
    where the address's path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ordered]
    pick = lambda values: F.coalesce(*[F.when(fit, value) for fit, value in zip(fits, values, strict=True)], F.lit(None).cast("string"))
    return pick([h + p for _, h, p in ordered]), pick([verdict for verdict, _, _ in ordered])


def _bits(url: Column) -> list[Column]:
    """The two bits that a URL sets in each word of its block."""
    mix = F.xxhash64(url, F.lit(1))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(mix, 6 * k).bitwiseAND(63).cast("int"))
    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(BLOCK_WORDS)]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter: one row per used block with its words."""
    return (
        listed.select(_block(F.col("canonical"), blocks).alias("block"), *[b.alias(f"w{k}") for k, b in enumerate(_bits(F.col("canonical")))])
        .groupBy("block")
        .agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(BLOCK_WORDS)])
    )


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Every page (``page_id``, ``url``) with ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    ``listed`` has a ``url`` column in any spelling. The rule's verdict counts;
    without one, listed pages are blocked and others allowed. Null addresses
    and those without ``://`` have an empty host and path and are allowed.
    Repeated pages stay, repeated list entries count once. Spark sends the
    filter to all tasks only when it has measured it as small.
    """
    listed = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct()
    blocks = max(1, math.ceil(listed.count() * BITS_PER_URL / (64 * BLOCK_WORDS)))
    wanted = pages.select("page_id", "url", canonical_url(F.col("url")).alias("canonical"))
    in_filter = F.lit(True)
    for k, bits in enumerate(_bits(F.col("canonical"))):
        in_filter = in_filter & (F.col(f"w{k}").bitwiseAND(bits) == bits)
    probed = wanted.join(bloom_blocks(listed, blocks), _block(F.col("canonical"), blocks) == F.col("block"), "left").select(
        "page_id", "url", "canonical", F.coalesce(F.col("canonical").isNotNull() & in_filter, F.lit(False)).alias("possible")
    )
    hits = probed.where("possible").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    passed = probed.where("not possible").withColumn("listed", F.lit(False))
    judged = hits.select("page_id", "url", F.coalesce("listed", F.lit(False)).alias("listed")).union(passed.select("page_id", "url", "listed"))
    parts = judged.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "listed")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return parts.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed",
    )
