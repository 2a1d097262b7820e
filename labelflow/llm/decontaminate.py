"""Benchmark passages inside documents: q-gram lemma filter, then banded alignment.

A passage of m characters that reached a document with at most k edits still shares at least
m - q + 1 - k*q of its q-grams, all on diagonals at most k apart. Regions below that count cannot
match; the others are aligned. Passages for which that count falls to zero are searched by shorter grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.session import read_table

#: Gram lengths, longest first. A passage takes the first one of which an edited copy must share a gram.
GRAM_BYTES = (8, 4, 1)
BREAKS = re.compile(r"[\W_]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str | None) -> bytes:
    """Lower-case letters and digits of ``text`` with single spaces between words, as UTF-8."""
    return BREAKS.sub(" ", (text or "").lower()).strip().encode("utf-8", "replace")


def grams(data: bytes, q: int) -> np.ndarray:
    """The ``q`` bytes (8 at most) from each position as one number."""
    if len(data) < q:
        return np.empty(0, np.uint64)
    view = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data + bytes(8 - q), np.uint8), 8)
    return np.ascontiguousarray(view).view("<u8").ravel() & np.uint64((1 << 8 * q) - 1)


def edits_within(passage: bytes, region: bytes, budget: int) -> int | None:
    """Fewest edits that turn ``passage`` into a part of ``region``; None if over ``budget``.

    ``region`` is at least as long as ``passage``. Only the band of diagonals between both starts and
    both ends is filled.
    """
    if passage in region:
        return 0
    target = np.frombuffer(region, np.uint8)
    steps = np.arange(len(region) - len(passage) + 1)
    row = np.zeros(len(steps), np.int64)
    for done, letter in enumerate(passage):
        best = row + (target[done:done + len(steps)] != letter)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > budget:
            return None
    return int(row.min())


def gram_length(size: int, budget: int) -> int:
    """The gram length for a passage of ``size`` bytes and up to ``budget`` edits."""
    return next((q for q in GRAM_BYTES if size - q + 1 - budget * q > 0), 1)


class PassageIndex:
    """All grams of ``q`` bytes of a block of passages, sorted, with a bit table in front."""

    def __init__(self, passages: list[tuple[object, bytes]], edit_share: float, q: int):
        self.passages, self.q = passages, q
        self.budgets = np.array([int(edit_share * len(p)) for _, p in passages])
        self.needed = np.array([max(len(p) - q + 1 - k * q, 1) for (_, p), k in zip(passages, self.budgets)])
        found = [grams(p, q) for _, p in passages]
        codes = np.concatenate([np.empty(0, np.uint64), *found])
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.owner = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.at = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in found]])[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[(self.codes * MIX) >> np.uint64(42)] = True

    def search(self, data: bytes) -> list[tuple[object, int]]:
        """``(item, edits)`` of each passage found in the normalized text ``data``."""
        codes = grams(data, self.q)
        places = np.flatnonzero(self.known[(codes * MIX) >> np.uint64(42)])
        bands, shared = np.empty(0, np.int64), np.empty(0, np.int64)
        for begin in range(0, len(places), 1 << 14):
            part = places[begin:begin + (1 << 14)]
            low = np.searchsorted(self.codes, codes[part], "left")
            count = np.searchsorted(self.codes, codes[part], "right") - low
            hit = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            owner, diagonal = self.owner[hit], np.repeat(part, count) - self.at[hit]
            # One number per passage and band; a negative diagonal stays within its passage.
            found, times = np.unique((owner << 36) + (1 << 35) + diagonal // (self.budgets[owner] + 1), return_counts=True)
            both, place = np.unique(np.concatenate([bands, found]), return_inverse=True)
            shared = np.bincount(place, np.concatenate([shared, times]), len(both)).astype(np.int64)
            bands = both
        # Bands overlap by half: each counts with the next one.
        follows = np.append(np.diff(bands) == 1, False)[:len(bands)]
        shared = shared + np.where(follows, np.append(shared[1:], 0)[:len(bands)], 0)
        edits: dict[int, int] = {}
        for key in bands[shared >= self.needed[bands >> 36]].tolist():
            owner, band = key >> 36, (key & ((1 << 36) - 1)) - (1 << 35)
            if edits.get(owner) == 0:
                continue
            passage, budget = self.passages[owner][1], int(self.budgets[owner])
            start = band * (budget + 1) - budget
            width = 4 * (budget + 1) + len(passage)
            # Zero bytes, which no passage has, stand for what lies before and after the text.
            region = (bytes(max(-start, 0)) + data[max(start, 0):max(start + width, 0)]).ljust(width, b"\0")
            cost = edits_within(passage, region, budget)
            if cost is not None:
                edits[owner] = min(cost, edits.get(owner, cost))
        return [(self.passages[owner][0], cost) for owner, cost in sorted(edits.items())]


def passage_blocks(benchmark: DataFrame, block_bytes: int = 4 << 20, item_id: str = "item_id",
                   text: str = "text") -> Iterator[list[tuple[object, bytes]]]:
    """Distinct benchmark passages in blocks of bounded size; those without a letter or digit are left out."""
    block, size = [], 0
    for row in benchmark.select(item_id, text).distinct().toLocalIterator():
        passage = normalized(row[1])
        if not passage:
            continue
        block.append((row[0], passage))
        size += len(passage)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08) -> DataFrame:
    """``docs`` with ``leaks``: ``(item_id, edits)`` of every benchmark passage a text holds.

    A passage is found when at most ``edit_share`` of its characters were edited; case and
    punctuation do not count. Null and empty texts hold none. The benchmark is broadcast in blocks
    of about 4 MB, each compared with all documents.
    """
    item = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{item},edits:int>>"
    found = docs.withColumn("leaks", F.from_json(F.lit("[]"), kind))
    for block in passage_blocks(benchmark):
        by_length: dict[int, list] = {}
        for item_id, passage in block:
            by_length.setdefault(gram_length(len(passage), int(edit_share * len(passage))), []).append((item_id, passage))
        found = found.withColumn("leaks", F.concat("leaks", _search(docs.sparkSession, by_length, edit_share, kind)("text")))
    return found


def _search(spark: SparkSession, by_length: dict[int, list], edit_share: float, kind: str):
    """A function of texts that finds the passages listed for each gram length."""
    shared = spark.sparkContext.broadcast(by_length)  # Plain values: workers may lack this package.

    @F.pandas_udf(kind)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indexes = [PassageIndex(passages, edit_share, q) for q, passages in shared.value.items()]
        for texts in batches:
            data = map(normalized, texts)
            yield pd.Series([[{"item_id": i, "edits": n} for index in indexes for i, n in index.search(d)] for d in data],
                            dtype=object)

    return search


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each benchmark passage in a document, with its number of edits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
