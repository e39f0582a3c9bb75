"""Token counts of whole texts, exact also for documents too long to encode at once.

A byte-level BPE tokenizer first cuts a text into pieces by a pattern that
reads from left to right, then merges bytes within each piece. What follows a
piece boundary is therefore encoded alike whatever stands before it, and two
facts give exact counts without encoding a whole text in one go:

* A boundary always lies before white space that follows other text. Ordinary
  documents are counted as units cut there, and frequent units are encoded once.
* Overlapping chunks of a huge document are encoded with offsets. Where the
  left chunk, itself in step with the whole text, has a piece boundary that the
  right chunk shares, both continue alike, so the counts are spliced there.
  When an overlap has no such boundary, it is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxpulse.llm.text import read_documents

UNIT = re.compile(r"\s*\S+|\s+")
#: White space that tokenizers and Python may class differently; such texts are encoded as they are.
RARE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")
UNIT_MEMO = 500_000
UNIT_CHARS = 40
#: Texts whose units are held at once.
PART = 250
#: Characters at the end of a chunk whose pieces may change when more text follows: the longest added token and a look-ahead.
MARGIN = 64


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _piece_starts(encoding) -> dict[int, int]:
    """Offset of each piece's first character, with the number of tokens before it."""
    starts: dict[int, int] = {}
    last = None
    for at, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word != last:
            starts[start] = at
            last = word
    return starts


def count_spliced(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a text of any length, encoding at most a few chunks at a time.

    The counted part always ends at a piece boundary of the whole text. The
    next chunk starts ``overlap`` characters before the end of the last one
    and takes over at the first boundary that both share; until there is one,
    the overlap doubles. A text without any boundary is thus encoded whole.
    """
    total, begin, end = 0, 0, min(chunk, len(text))
    left = _encode(tokenizer, text[begin:end])
    base = 0  # tokens of the left chunk before its counted part starts
    floor = 0  # where, in the text, the left chunk is known to be in step
    while end < len(text):
        width = overlap
        left_starts = {begin + at: n for at, n in _piece_starts(left).items() if floor <= begin + at <= end - MARGIN}
        while True:
            start = max(floor, end - width)
            stop = min(len(text), end + chunk)
            right = _encode(tokenizer, text[start:stop])
            shared = [at for at in (start + a for a in _piece_starts(right)) if at in left_starts and (at > start or at == floor)]
            if shared:
                break
            width *= 2
        splice = min(shared)
        total += left_starts[splice] - base
        base = _piece_starts(right)[splice - start]
        left, begin, end, floor = right, start, stop, splice
    return total + len(left) - base


def _encode(tokenizer: Tokenizer, text: str):
    return tokenizer.encode(text, add_special_tokens=False)


class TokenCounter:
    """Counts tokens of texts, remembering the counts of short frequent units."""

    def __init__(self, path: str, huge_chars: int, overlap_chars: int) -> None:
        self.tokenizer = load_tokenizer(path)
        self.huge, self.overlap = huge_chars, overlap_chars
        self.memo: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        counts, units = [0] * len(texts), {}
        for i, text in enumerate(texts):
            if not text:
                continue
            if len(text) > self.huge:
                counts[i] = count_spliced(self.tokenizer, text, self.huge, self.overlap)
            else:
                units[i] = [text] if RARE_SPACE.search(text) else UNIT.findall(text)
        if len(self.memo) > UNIT_MEMO:
            self.memo.clear()
        memo = self.memo
        new = list({u for found in units.values() for u in found if u not in memo})
        for unit, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            memo[unit] = len(encoding)
        for i, found in units.items():
            counts[i] = sum(map(memo.__getitem__, found))
        for unit in new:
            if len(unit) > UNIT_CHARS:
                del memo[unit]
        return counts


@lru_cache(maxsize=1)
def shared_counter(path: str, huge_chars: int, overlap_chars: int) -> TokenCounter:
    """One counter per Python worker, so that its tasks share what it remembers."""
    return TokenCounter(path, huge_chars, overlap_chars)


def token_count(text: Column, tokenizer_path: str, huge_chars: int = 50_000, overlap_chars: int = 2_000) -> Column:
    """Tokens of a text under a byte-level BPE tokenizer file, as its library counts them.

    No begin, end or other tokens are added, and nothing is cut or padded; the
    strings of special tokens inside a text count as those tokens. Null and
    empty texts have none. Texts over ``huge_chars`` are encoded in overlapping
    chunks. The file must be readable on every executor.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared_counter(tokenizer_path, huge_chars, overlap_chars)
        for texts in batches:
            parts = (texts.iloc[i : i + PART].tolist() for i in range(0, len(texts), PART))
            yield pd.Series([n for part in parts for n in counter.count(part)], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (
        read_documents(spark, folder)
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            token_count(F.col("text"), path).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
