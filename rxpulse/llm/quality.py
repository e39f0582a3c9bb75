"""Quality rules for documents, with a divergence test against language references.

A document's letters, digits, marks and other characters, and its use of the
most common words, form two histograms. Each language has a reference of the
same two histograms over all of its documents. The Jensen-Shannon distance
tells how far a document lies from the nearest reference; ordinary text lies
close to its language, while boards of symbols, shouting, tables and word
repetitions lie far off. Short documents vary too much by chance and are not
judged this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.text import SPACES, bind, read_documents, shingle_hashes, split_words, written

SYMBOLS = "#*$%&|<>"
#: Character classes of the first histogram beside lower-case letters, by pattern; what fits none is the last bin.
CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()-]", f"[{SYMBOLS}]")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    ``min_words`` and ``max_repeat_share`` reject short and repetitive texts.
    A word is common if it makes up ``common_share`` of a language, so a
    language has a bounded number of them. Documents of ``judged_words`` words
    or more fail when a distance to the nearest reference exceeds
    ``max_class_distance`` or ``max_word_distance`` (both from 0 to 1).
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    common_share: float = 0.005
    judged_words: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.4


def text_measures(text: Column, common: dict[str, list[float]]) -> Column:
    """Counts of a whole text, its character classes, and its distance from the languages' common words."""

    def measures(words: Column, marks: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_of(marks, f"[{SYMBOLS}]").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.array(*[count_of(marks, kind) for kind in CLASSES], F.length(marks).cast("long")).alias("classes"),
            common_word_distance(words, common).alias("word_distance"),
        )

    marks = F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")
    return bind(split_words(text), lambda words: bind(marks, lambda m: measures(words, m)))


def count_of(marks: Column, pattern: str) -> Column:
    """How many characters fit a pattern for one character."""
    return (F.length(marks) - F.length(F.regexp_replace(marks, pattern, ""))).cast("long")


def divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def common_word_distance(words: Column, common: dict[str, list[float]]) -> Column:
    """Jensen-Shannon distance to the nearest language over its common words and one bin for all others.

    ``common`` has each common word's share of every language. Only words that
    the text holds are visited; a missing word adds half its share.
    """
    if not common:
        return F.lit(0.0)
    languages = range(len(next(iter(common.values()))))
    total = [sum(shares[k] for shares in common.values()) for k in languages]
    shares = F.create_map(*[x for w, q in common.items() for x in (F.lit(w), F.array(*[F.lit(float(v)) for v in q]))])

    def distance(found: Column) -> Column:
        firsts = F.filter(
            F.transform(found, lambda w, i: F.when((i == 0) | (w != F.get(found, F.greatest(i - 1, F.lit(0)))), i)),
            lambda i: i.isNotNull(),
        )

        def bins(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda at, k: F.struct(
                    ((F.coalesce(F.get(starts, k + 1), F.size(found)) - at) / F.size(words)).alias("p"),
                    F.element_at(shares, F.get(found, at)).alias("q"),
                ),
            )

        def nearest(held: Column) -> Column:
            others = 1 - F.size(found) / F.size(words)

            def of_language(k: int) -> Column:
                start = F.lit(total[k] / 2) + divergence(others, F.lit(max(0.0, 1 - total[k])))
                return F.aggregate(held, start, lambda a, b: a + divergence(b["p"], b["q"][k]) - b["q"][k] / 2)

            return F.sqrt(F.greatest(F.least(*map(of_language, languages), F.lit(1.0)), F.lit(0.0)))

        return bind(bind(firsts, bins), nearest)

    found = F.sort_array(F.filter(words, lambda w: w.isin(list(common))))
    return F.when(F.size(words) > 0, bind(found, distance)).otherwise(1.0)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words: Column, length: int = 3) -> Column:
    """Words inside runs of ``length`` words that occur twice or more, first occurrences included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(runs: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(runs, i)["h"] == F.get(runs, j)["h"], F.lit(False))
            marked = F.transform(runs, lambda run, i: F.when((i > 0) & same(i, i - 1) | same(i, i + 1), run["i"]))
            return F.filter(marked, lambda i: i.isNotNull())

        at = F.flatten(F.transform(bind(placed, starts), lambda i: F.array(*[i + k for k in range(length)])))
        twice = bind(F.sort_array(hashes), lambda x: F.exists(F.transform(x, lambda h, i: h == F.get(x, i + 1)), lambda same: same))
        return F.when(twice, F.size(F.array_distinct(at))).otherwise(0).cast("long")

    return bind(shingle_hashes(words, length), covered)


def common_words(documents: DataFrame, share: float) -> dict[str, list[float]]:
    """Every language's common words with their share of each language, counted over all documents.

    At most ``1 / share`` words of a language qualify, so the answer is small.
    Documents without a language form a reference of their own.
    """
    counts = written(
        documents.select("lang", F.explode(split_words(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")),
        "word-counts",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = {row.lang: row.total for row in totals.orderBy("lang").collect()}
    often = counts.join(totals, counts["lang"].eqNullSafe(totals["lang"])).where(F.col("n") >= share * F.col("total"))
    shares: dict[str, list[float]] = {row.word: [0.0] * len(languages) for row in often.select("word").distinct().orderBy("word").collect()}
    order = {lang: k for k, lang in enumerate(languages)}
    for row in counts.where(F.col("word").isin(list(shares))).collect():
        shares[row.word][order[row.lang]] = row.n / languages[row.lang]
    return shares


def judge_documents(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents' ids with their measures, both distances, ``base_failed`` and ``kept``.

    ``documents`` has ``doc_id``, ``text`` and ``lang``. Null and empty texts
    have no words and fail; repeated rows are judged alike; an empty table
    gives an empty result.
    """
    common = common_words(documents, rules.common_share)
    measured = written(
        documents.select("doc_id", "lang", text_measures(F.coalesce("text", F.lit("")), common).alias("m")).select("doc_id", "lang", "m.*"),
        "quality-measures",
    )
    # Bins: lower-case letters, then CLASSES, then the characters of none of them.
    marks, counted = F.element_at("classes", -1), F.slice("classes", 1, len(CLASSES))
    bins = F.flatten(
        F.array(
            F.array(F.col("word_chars") - marks), counted, F.array(marks - F.aggregate(counted, F.lit(0).cast("long"), lambda a, b: a + b))
        )
    )
    measured = measured.withColumn("bins", bins)
    width = range(len(CLASSES) + 2)
    classes = measured.where("word_chars > 0").groupBy("lang").agg(F.array(*[F.sum(F.get("bins", k)) / F.sum("word_chars") for k in width]).alias("q")).collect()
    distances = [
        sum((divergence(F.get("bins", k) / F.col("word_chars"), F.lit(float(row.q[k]))) for k in width), F.lit(0.0)) for row in classes
    ]
    nearest = F.when(F.col("word_chars") > 0, F.sqrt(F.greatest(F.least(*distances, F.lit(1.0), F.lit(1.0)), F.lit(0.0)))).otherwise(1.0)
    failed = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words"))
    far = (F.col("class_distance") > rules.max_class_distance) | (F.col("word_distance") > rules.max_word_distance)
    return (
        measured.withColumn("class_distance", nearest)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~((F.col("n_words") >= rules.judged_words) & far))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "class_distance", "word_distance",
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training: long enough, not repetitive, and written like their language."""
    return judge_documents(read_documents(spark, folder))
