"""Every pipeline stage on the table with nulls and repeated rows, and on an empty one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_accept_odd_rows(spark, odd):
    whole = spark.read.parquet(f"{odd}/documents.parquet")
    for docs in (whole, whole.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, odd)
            assert set(docs.columns) <= set(result.columns), name
            assert (result.count() > 0) == (docs is whole), name


def test_other_columns_keep_their_values(spark, odd):
    """Also those with names that a stage uses itself."""
    extra = ["size", "copies", "preference", "document", "code", "label", "n", "kept", "component_id"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in extra])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd)
        wrong = F.exists(F.array(*[~F.col(c).eqNullSafe(F.concat(F.lit(f"{c} "), "doc_id")) for c in extra]), lambda x: x)
        assert result.count() > 0 and result.where(wrong).count() == 0, name


def test_texts_that_share_an_id_are_no_copies_of_each_other(spark, odd):
    """Words are made up."""
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    a, b, c = text(), text(), text()
    docs = spark.createDataFrame([(1, a), (1, a), (1, b), (2, a), (3, c), (None, c), (4, None), (5, "")], "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, odd)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, a), (1, b), (3, c), (4, None)])


def test_each_row_gets_its_own_verdict(spark, odd):
    """Rows that share an id, null included, with dropped ones stay. Words are made up."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(20)]
    text = lambda: " ".join(rng.choices(words, k=150))
    a, b, c = text(), text(), text()
    stay = lambda stage, rows: sorted(
        (str(r.doc_id), r.text) for r in stage(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), odd).collect()
    )
    assert stay(corpus_pipeline.near_duplicates, [(1, a, "en"), (2, a, "en"), (2, b, "en"), (None, c, "en"), (None, c + " x", "en")]) in (
        sorted([("1", a), ("2", b), ("None", c)]), sorted([("1", a), ("2", b), ("None", c + " x")])
    )
    assert stay(corpus_pipeline.quality_rules, [(None, a, "en"), (None, "short", "en"), (1, b, "en"), (1, None, "en")]) == sorted([("None", a), ("1", b)])
    item = spark.read.parquet(f"{odd}/benchmark.parquet").where("size(split(text, ' ')) > 9").first().text
    assert stay(corpus_pipeline.benchmark_decontamination, [(None, a, "en"), (None, item, "en"), (1, b, "en"), (1, item, "en")]) == sorted([("None", a), ("1", b)])
