"""Secrets in texts: known forms by pattern, unknown ones by how random their characters are.

Assignments, access keys and long hex strings are found by pattern. Other long
strings are scored by two Markov models of neighbouring characters, one of
random strings and one of ordinary identifiers. The labelled samples are the
long strings of the corpus: those within a pattern's match are random, the
others ordinary. A string whose log-likelihood ratio is high is a secret too.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.text import bind, read_documents, written

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"(?<![0-9a-f])[0-9a-f]{32,}"}
VALUE_CHARS = 8
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = [*PATTERNS, "random"]
SPAN = "struct<start:int,kind:int,end:int,value:string>"
CODES = 128
#: Sightings of a character that the general frequency of its followers counts as; high enough that a lone secret among the ordinary strings does not vouch for itself.
BACK_OFF = 200


def spans_of(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches with their positions in code points, end exclusive.

    Spark returns matches without positions; these follow from the lengths of
    the matches and of the pieces between them.
    """

    def placed(found: Column) -> Column:
        def walk(gaps: Column) -> Column:
            steps = F.transform(found, lambda value, i: F.struct(value.alias("value"), F.length(F.get(gaps, i)).alias("gap")))
            start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

            def step(done: Column, x: Column) -> Column:
                begin = done["at"] + x["gap"]
                end = begin + F.length(x["value"])
                span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
                return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span.cast(SPAN))).alias("spans"))

            return F.aggregate(steps, start, step, lambda done: done["spans"])

        return F.when(F.size(found) > 0, bind(F.split(text, pattern, -1), walk)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def known_spans(text: Column) -> Column:
    found = [spans_of(text, pattern, kind) for kind, pattern in enumerate(PATTERNS.values())]
    found[0] = F.filter(found[0], lambda span: F.length(F.regexp_extract(span["value"], ASSIGN, 2)) >= VALUE_CHARS)
    return F.concat(*found)


def pair_codes(value: Column) -> Column:
    """A number for each pair of neighbouring characters."""
    code = lambda i: F.ascii(F.substr(value, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * CODES + code(i + 1))


def likelihood_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of each character given the one before.

    ``strings`` has ``value`` and ``random``. Counts cover all strings; one row
    per character pair reaches the driver, which the alphabet bounds.
    """
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    pairs = strings.select("random", F.explode(pair_codes(F.col("value"))).alias("pair")).groupBy("random", "pair").count()
    for row in pairs.collect():
        counts[row.random][row.pair] = row["count"]
    if not counts[True]:
        return [0.0] * CODES**2
    before, after = ({label: Counter() for label in counts} for _ in range(2))
    for label, seen in counts.items():
        for pair, n in seen.items():
            before[label][pair // CODES] += n
            after[label][pair % CODES] += n

    def chance(label: bool, pair: int) -> float:
        """Of the second character after the first; where that is rare, of the second character anywhere."""
        anywhere = (after[label][pair % CODES] + 0.5) / (after[label].total() + 32)
        return (counts[label].get(pair, 0) + BACK_OFF * anywhere) / (before[label][pair // CODES] + BACK_OFF)

    return [math.log(chance(True, pair) / chance(False, pair)) for pair in range(CODES**2)]


def find_secrets(documents: DataFrame, min_ratio: float = 12.0) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end, in code points) of each document's secrets.

    ``kind`` numbers ``KINDS``. ``min_ratio`` is the log-likelihood ratio from
    which a long string is a secret. Null and empty texts have no spans, and
    repeated rows are searched alike.
    """
    text = F.coalesce("text", F.lit(""))
    found = written(
        documents.select("doc_id", known_spans(text).alias("known"), spans_of(text, LONG_STRING, len(PATTERNS)).alias("long")), "secret-strings"
    )
    inside = lambda span, known: F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    labelled = F.transform("long", lambda x: F.struct(x["value"].alias("value"), inside(x, F.col("known")).alias("random")))
    ratios = likelihood_ratios(found.select(F.explode(labelled).alias("s")).select("s.*"))
    model = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    score = lambda value: F.aggregate(pair_codes(value), F.lit(0.0), lambda total, pair: total + F.get(model, pair))
    more = F.filter("long", lambda x: ~inside(x, F.col("known")) & (score(x["value"]) >= min_ratio))
    bare = F.transform(F.concat("known", more), lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return found.select("doc_id", F.sort_array(bare).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document, for masking before training."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), x["kind"]), x["start"], x["end"])), ","
    )
    known = F.filter("spans", lambda x: x["kind"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("random").alias("n_random"),
    )
