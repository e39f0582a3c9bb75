"""Jaccard groups, periodic runs and vector codes against brute-force versions, on rows invented for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from rxpulse.llm import jaccard, periodicity, vector_codes

VOCABULARY = [f"w{i}" for i in range(300)]


def shingles(text):
    words = (text or "").lower().split()
    size = min(5, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def jaccard_groups(rows):
    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in set(group)}
    return [(doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group, strict=True)]


@pytest.mark.parametrize(("crowd", "region"), [(4096, 4_000_000), (3, 3000)])
def test_jaccard_groups_equal_all_pairs(spark, monkeypatch, crowd, region):
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    monkeypatch.setattr(jaccard, "REGION", region)
    rng = random.Random(5)
    shared = " ".join(rng.choices(VOCABULARY, k=40))
    rows = [(None, None), (1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One TWO"), (5, "One TWO"), (None, "one two"), (None, "a b c d e f")]
    for size in [3, 6, 30, 80, 200] * 8:
        base = rng.choices(VOCABULARY, k=size)
        for _ in range(rng.choice([1, 2, 5, 9])):
            words = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                words[rng.randrange(size)] = rng.choice(VOCABULARY)
            rows.append((10 + len(rows), rng.choice(["", f"{shared}\n"]) + " ".join(words)))
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, text_id int, region string")
    found = [tuple(r) for r in jaccard.similar_documents(docs).collect()]
    assert sorted(found, key=str) == sorted(jaccard_groups(rows), key=str)


def test_edited_copies_of_one_text_are_not_compared_one_by_one(monkeypatch):
    """No pivot divides them, so each further pivot would read all of them again."""
    rng, compared, overlaps = np.random.default_rng(2), [], jaccard.overlaps
    monkeypatch.setattr(jaccard, "overlaps", lambda pivot, sets: compared.append(len(sets)) or overlaps(pivot, sets))
    sets = []
    for _ in range(400):
        edited = rng.random(100) < rng.uniform(0, 0.3)
        sets.append(np.unique(np.where(edited, rng.integers(100, 1000, 100), np.arange(100))).astype(np.uint64))
    both = np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in sets] for a in sets])
    sizes = both.diagonal()
    label, before = np.arange(400), None
    while not np.array_equal(label, before):
        before, label = label, np.where(180 * both >= 80 * (sizes[:, None] + sizes), label, 400).min(axis=1)
    assert 1 < len(set(label)) < 400
    assert np.array_equal(jaccard.join_region(sets, 80), label)
    assert sum(compared) <= 10 * len(sets)


def test_jaccard_groups_of_no_documents(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def runs_by_comparison(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(1500):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 5]))) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert [tuple(r) for r in periodicity.find_runs(words).tolist()] == runs_by_comparison(words)


def test_runs_of_a_very_long_text():
    rng = random.Random(4)
    pattern = [str(rng.randrange(900)) for _ in range(15_000)]
    assert periodicity.find_runs(pattern * 5).tolist() == [[0, 75_000, 15_000]]


def test_reports_of_repeated_patterns(spark):
    texts = [None, "", " \n ", "a b c", "x  a b\na b a b a b y", "Z " * 7 + "end", "a b a b a b y", "x  a b\na b a b a b y"]
    docs = spark.createDataFrame([(i or None, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodicity.run_report(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [(r.n_runs, r.start, r.runs_sha256, r.collapsed_sha256) for r in (rows[None], rows[1], rows[2])] == [(0, None, digest(""), digest(""))] * 3
    assert tuple(rows[4])[1:] == (1, 1, 8, 2, 4000, digest("1,8,2\n"), digest("x a b y"))
    assert tuple(rows[4])[1:] == tuple(rows[7])[1:]
    assert tuple(rows[5])[1:] == (1, 0, 7, 1, 7000, digest("0,7,1\n"), digest("Z end"))
    assert rows[6].n_runs == 0
    assert periodicity.run_report(docs.limit(0)).count() == 0


def codes_by_comparison(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    books = [vectors[:entries] for vectors in cut]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, vectors in enumerate(cut):
            codes = [nearest(x, books[p])[1] for x in vectors]
            for i in set(codes):
                members = [x for x, code in zip(vectors, codes, strict=True) if code == i]
                books[p] = [*books[p][:i], [sum(c) // len(members) for c in zip(*members, strict=True)], *books[p][i + 1 :]]
    found = [[nearest(x, books[p]) for p, x in enumerate(v)] for v in zip(*cut, strict=True)]
    errors = [sum(d for d, _ in f) for f in found]
    total = lambda label: sum(e for e, row in zip(errors, kept, strict=True) if row[2] == label)
    return [(i, "".join(f"{c:02x}" for _, c in f), e, total(label)) for (i, _, label), f, e in zip(kept, found, errors, strict=True)]


@pytest.mark.parametrize("width", [4, 3, 1])
def test_vector_codes_equal_direct_distances(spark, width):
    rng = random.Random(width)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5, -1.25]) for _ in range(4 * width)], rng.choice([None, 1, 2])) for i in range(150)]
    rows += [(200, None, 1), (201, [None] * 4 * width, 1), (202, [float("nan")] * 4 * width, None), (203, [float("-inf")] * 4 * width, 2), rows[7]]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, error string")
    found = vector_codes.encode(vectors, parts=4, entries=9).select("vec_id", "code", "error", "label_error")
    assert sorted(map(tuple, found.collect())) == sorted(codes_by_comparison(rows, 4, 9, 2))
    assert vector_codes.encode(vectors.limit(0)).count() == 0


def test_vector_codes_of_odd_lengths_and_sizes(spark):
    rows = [(1, [1e30, 0.0, 1.0], 1), (2, [1.0], 1), (3, [], None)]
    found = vector_codes.encode(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), parts=2).collect()
    assert sorted((r.vec_id, r.error) for r in found) == [(1, 0), (2, 0), (3, 0)]
