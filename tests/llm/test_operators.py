"""Corpus operators against brute-force versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from rxpulse.llm import decontaminate, language, line_runs, mixing, quality, secrets, sharding, simhash, tokens, urls

WORDS = "stone river walk green light under table seven morning quiet paper glass winter road letter open".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = tokens.load_tokenizer(path), random.Random(1)
    parts = ["a", "é", "  ", "\n", "'s", "!", "\xa0", "\x1c", "<|endoftext|>", "<|endof", "漢字", "🙂", " ", "12"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(200)), "x" * 3000]
    expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    df = frame(spark, list(enumerate(texts)))
    for huge in (50_000, 200):
        got = df.select("doc_id", tokens.token_count(F.col("text"), path, huge, 20).alias("n")).collect()
        assert {r.doc_id: r.n for r in got} == dict(enumerate(expected))


def test_language_of_held_out_and_odd_texts():
    rng = random.Random(2)
    make = {"en": ["the", "and", "with", "thing", "over"], "de": ["der", "und", "nicht", "schön", "über"]}
    text = lambda lang: "\n".join(" ".join(rng.choices(make[lang], k=9)) for _ in range(4))
    model = language.train([(lang, text(lang)) for lang in make for _ in range(30)])
    shares = language.Labeller(model).document_shares([text("en"), text("de"), None, "", "12 !?", "the and with thing nicht und der schön über der"])
    assert [shares[0].argmax(), shares[1].argmax()] == [model.labels.index("en"), model.labels.index("de")]
    assert not shares[2:5].any()
    assert 0.1 < shares[5].min() < 0.5
    assert language.train([]).labels == []


def test_urls_are_judged_by_rule_then_by_list(spark):
    pages = frame(spark, [(1, "http://WWW.a.net/x"), (2, "https://bad.com/p/?utm_source=q#top"), (3, "https://bad.com/q"), (4, None), (5, "no scheme"), (6, "http://n.net"), (2, "https://bad.com/p/?utm_source=q#top")], "page_id long, url string")
    listed = frame(spark, [("http://www.bad.com/p",), ("http://www.bad.com/p",), (None,)], "url string")
    got = sorted(map(tuple, urls.judge_urls(pages, listed, [("block", "net", "/"), ("allow", "a.net", "/x")]).select("page_id", "host", "path", "rule", "verdict").fillna("-").collect()))
    assert got == [
        (1, "www.a.net", "/x", "a.net/x", "allow"), (2, "bad.com", "/p/", "-", "block"), (2, "bad.com", "/p/", "-", "block"),
        (3, "bad.com", "/q", "-", "allow"), (4, "", "", "-", "allow"), (5, "", "", "-", "allow"), (6, "n.net", "", "-", "allow"),
    ]
    assert urls.judge_urls(pages, listed.limit(0), []).where("verdict = 'block'").count() == 0


def test_repeated_line_runs_equal_brute_force(spark):
    rng = random.Random(3)
    docs = [(d, "\n".join(rng.choices(["a b", "c", "d e f", "", "g", "h i j k"], k=rng.randint(0, 9)))) for d in range(80)] + [(80, None)]
    seen: dict[tuple, list] = {}
    for d, text in docs:
        lines = (text or "").split("\n")
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[i:j]) >= 7:
                    seen.setdefault(tuple(lines[i:j]), []).append((d, i))
    removed = {d: set() for d, _ in docs}
    for run, places in seen.items():
        for d, i in places:
            if (d, i) > min(places):
                removed[d] |= set(range(i, i + len(run)))
    got = {r.doc_id: r for r in line_runs.drop_repeated_runs(frame(spark, docs), 7).collect()}
    assert {d: set(r.removed_lines) for d, r in got.items()} == removed
    assert all(got[d].text == "\n".join(x for i, x in enumerate(t.split("\n")) if i not in removed[d]) for d, t in docs if t is not None)


def test_many_blank_lines_before_a_repeated_passage(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = [(1, "\n" * 30_000 + passage), (2, "\n" * 30_000 + passage + "\nend")]
    got = {r.doc_id: (len(r.removed_lines), r.text) for r in line_runs.drop_repeated_runs(frame(spark, docs), 50).collect()}
    assert got == {1: (0, docs[0][1]), 2: (30_001, "end")}


def test_texts_that_share_an_id_keep_their_lines(spark):
    passage = "one two three four\nfive six seven"
    docs = [(1, passage), (1, passage), (1, passage + "\nend"), (2, "start\n" + passage), (None, passage), (3, passage + "\n" + passage)]
    got = line_runs.drop_repeated_runs(frame(spark, docs).withColumn("removed_lines", F.lit("old")), 7)
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == sorted(
        [(0, passage), (1, passage), (1, passage), (1, passage + "\nend"), (2, "start"), (3, "")]
    )
    assert line_runs.drop_repeated_runs(frame(spark, []), 7).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randint(0, 90), 1.0) for i in range(4000)]
    sized = frame(spark, rows, "doc_id long, source string, size long, preference double")
    got = mixing.copies_taken(sized, mixing.sampling_plan(sized)).collect()
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size
    total, capped = sum(sizes.values()), 3 * sizes["b"]
    level = total / 8 if total / 8 * 2 <= capped else (total - capped) / 6
    targets = {"a": 5 * level, "b": min(capped, 2 * level), None: level}
    taken = Counter()
    for r in got:
        assert r.copies <= 3 and r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 90 for s in targets)
    assert mixing.copies_taken(sized.limit(0), mixing.sampling_plan(sized.limit(0))).count() == 0


def test_simhash_components_equal_brute_force(spark):
    rng, codes = random.Random(5), set()
    for centre in [rng.getrandbits(64) for _ in range(12)]:
        for _ in range(60):
            code = centre
            for bit in rng.sample(range(64), rng.randint(0, 7)):
                code ^= 1 << bit
            codes.add(code)
    codes = [*codes, *list(codes)[:5]]
    label = list(range(len(codes)))
    for _ in codes:
        new = [min(label[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 4) for a in codes]
        if new == label:
            break
        label = new
    df = frame(spark, [(i, c - (c >> 63 << 64)) for i, c in enumerate(codes)], "doc_id long, code long")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df).collect()} == dict(enumerate(label))


def test_simhash_is_the_bitwise_majority():
    shingles = [xxhash.xxh64_intdigest(x, 42) for x in ("a b c d", "b c d é", "c d é f")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in shingles) >= 2)
    assert simhash.simhash("A b\tC  d é F", 4, 42) % 2**64 == expected
    assert simhash.simhash(None, 4, 42) == simhash.simhash(" \n", 4, 42) == 0


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(6)
    texts = [None, "", "a a a a", "a b c a b c", "\n x\n x\nx", *("".join(rng.choices(["a ", "b ", "\n", "#", "é ", "x\xa0y "], k=30)) for _ in range(200))]

    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.split()]
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), (text or "").count("#"), len(lines) - len(set(lines)), len(inside)

    got = quality.judge_documents(frame(spark, [(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: brute(t) for i, t in enumerate(texts)}
    plain = [(i, prose(rng, 120), "en") for i in range(40)]
    odd = [(99, prose(rng, 120).upper().replace(" ", "!! "), "en")]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(frame(spark, plain + odd, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_secrets_by_pattern_and_by_randomness(spark):
    """All keys here are made up for the test."""
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda: "".join(rng.choices(letters, k=40))
    rows = [(i, f"é🙂 token = '{key()}' {'_'.join(rng.choices(WORDS, k=5))}") for i in range(300)]
    loose = key()
    rows += [(900, f"see {loose} here"), (901, "see green_paper_winter_letter_road here"), (902, None), (903, "password: short AKIA1234")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(frame(spark, rows)).collect()}
    assert all(got[i] == [(3, 0, 52)] for i in range(300))
    assert got[900] == [(4, 3, 44)] and got[901] == got[902] == got[903] == []


def test_whole_documents_are_shuffled_into_shards(spark, scratch_dir, monkeypatch):
    rows = [(1, "stone", "en"), (2, "rivière", "fr"), (3, None, None), (4, "", "en")]
    frame(spark, rows, "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    dealt, shard_records = [], sharding.shard_records
    monkeypatch.setattr(sharding, "shard_records", lambda *args, **kwargs: dealt.append(shard_records(*args, **kwargs)) or dealt[-1])
    found = {r.doc_id: (r.size, r.text_crc32) for r in sharding.document_shards(spark, scratch_dir).collect()}
    assert found == {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t, _ in rows}
    assert sorted(tuple(r) for r in dealt[0].select("doc_id", "text", "lang").collect()) == rows


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = frame(spark, [(i % 500, None if i % 7 == 0 else "t", i) for i in range(1003)], "doc_id long, text string, slot long")
    got = sharding.shard_records(rows, shards=4, bucket_bytes=2000).collect()
    by_shard = {k: sorted(r.slot for r in got if r.shard == k) for k in range(4)}
    assert len(got) == 1003 and all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert sorted(map(str, got)) == sorted(map(str, sharding.shard_records(rows, shards=4, bucket_bytes=2000).collect()))
    assert sharding.shard_records(rows.limit(0)).count() == 0


def test_benchmark_items_are_found_in_long_and_edited_texts(spark):
    rng = random.Random(8)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    items = [(k, fresh(40)) for k in range(6)] + [(7, None), (8, "too short")]
    docs = [(k, f"{fresh(300)} {items[k][1].upper()}. {fresh(20)}") for k in range(6)]
    docs += [(10, items[0][1].rsplit(" ", 2)[0] + " " + fresh(30)), (11, fresh(500)), (12, None), (13, " ".join(items[1][1].split()[:20]))]
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_items(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()}
    assert got == {(k, k) for k in range(6)} | {(10, 0)}


def test_benchmark_items_are_found_in_each_text_under_a_shared_or_null_id(spark):
    rng = random.Random(10)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    items = [(k, fresh(40)) for k in range(3)]
    docs = [(None, fresh(9) + " " + items[0][1]), (None, fresh(70) + " " + items[1][1]), (1, fresh(50)), (1, items[2][1]), (None, None)]
    got = decontaminate.find_items(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(None, 0, 9), (None, 1, 70), (1, 2, 0)}


def test_records_that_share_a_key_are_spread_over_the_whole_order(spark):
    """Among them many different ones without an id and many copies of one."""
    rows = [(None, f"text {i}") for i in range(1000)] + [(-1, "copy")] * 1000 + [(i, "other") for i in range(1000)]
    shard = lambda: sharding.shard_records(frame(spark, rows).repartition(3), shards=4, keys=["doc_id"], bucket_bytes=4000).collect()
    got = shard()
    assert sorted(str((r.doc_id, r.text)) for r in got) == sorted(map(str, rows))
    assert sorted(r.slot * 4 + r.shard for r in got) == list(range(3000))
    for doc_id in (None, -1):
        tenths = Counter((r.slot * 4 + r.shard) // 300 for r in got if r.doc_id == doc_id)
        assert len(tenths) == 10 and max(tenths.values()) < 200
    assert sorted(map(str, got)) == sorted(map(str, shard()))


def test_fingerprints_without_an_id_link_their_neighbours(spark):
    rows = [(None, 0b1111), (1, 0), (2, 0b11111111), (None, 0xFFF << 40), (None, 0x1FFF << 40), (3, -1)]
    got = simhash.near_duplicate_groups(frame(spark, rows, "doc_id long, code long")).collect()
    assert {(r.doc_id, r.code, r.component_id) for r in got} == {
        (None, 0b1111, 1), (1, 0, 1), (2, 0b11111111, 1), (None, 0xFFF << 40, None), (None, 0x1FFF << 40, None), (3, -1, 3),
    }
