"""Spelling variants: words of a corpus that differ by one letter, grouped under their common forms.

Every word of the vocabulary generates its neighbourhood: all texts with one letter deleted or
replaced. (An insertion is a deletion seen from the longer word.) The texts are hashed, not built,
and looked up in Bloom filters of the vocabulary, one for each word length. Only hits are built and
joined with the vocabulary, which removes the false ones. The filters are broadcast in passes of at
most ``filter_bytes``, so their size does not grow with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.session import run_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
BITS_PER_WORD = 24
LANES = np.arange(8, dtype=np.uint64)


def word_counts(docs: DataFrame, text: str = "text", pattern: str = LETTERS, min_chars: int = 7) -> DataFrame:
    """``(word, n)``: how often each run of ``pattern`` of at least ``min_chars`` code points occurs.

    A-Z are lower-cased, other letters stay. Null texts have no words. Words are counted within
    each task first, so a word of a third of all places costs one row a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, found = re.compile(pattern), Counter()
        for batch in batches:
            for value in batch[0]:
                found.update(w for w in runs.findall((value.as_py() or "").encode().lower().decode())
                             if len(w) >= min_chars)
                if len(found) > 300_000:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, 0x9E3779B97F4A7C15, np.uint64))


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _by_length(words: list[str], chars: int = 1 << 20) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of equal length with their code points as a matrix of about ``chars`` cells."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        rows = max(1, chars // max(length, 1))
        for begin in range(0, len(group), rows):
            part = group[begin:begin + rows]
            codes = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).astype(np.uint64)
            yield part, codes.reshape(len(part), length)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """One bit for each of the eight numbers of a filter block."""
    second = (hashes * np.uint64(0xC2B2AE3D27D4EB4F))[:, None]
    return np.uint64(1) << ((second >> (LANES * np.uint64(6) + np.uint64(10))) & np.uint64(63))


def build_filters(words: DataFrame, sizes: dict[int, int], part_bytes: int = 4 << 20) -> tuple[DataFrame, dict]:
    """Blocked Bloom filters of ``words``, as rows ``(length, part, bits)``, and their layout.

    ``sizes`` counts the words of each length. Large filters are cut into parts by hash, so each
    part is built in one task from a bounded number of words. The layout gives, for each length,
    the binary logarithm of the number of parts and the number of blocks in a part.
    """
    layout = {}
    for length, count in sizes.items():
        cuts = max(0, (count * BITS_PER_WORD // 8 // part_bytes).bit_length())
        layout[length] = (cuts, (count * BITS_PER_WORD >> cuts) // 512 + 1)

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes in _by_length(batch[0].to_pylist()):
                hashes = _mix((codes * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "length": pa.array(np.full(len(part), codes.shape[1])),
                    "part": pa.array((hashes >> np.uint64(32) >> np.uint64(32 - layout[codes.shape[1]][0])).view(np.int64)),
                    "hash": pa.array(hashes.view(np.int64))})

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        blocks = np.zeros((layout[key[0].as_py()][1], 8), np.uint64)
        np.bitwise_or.at(blocks, (hashes >> np.uint64(8)) % np.uint64(len(blocks)), _bits(hashes))
        return pa.table({"length": [key[0].as_py()], "part": [key[1].as_py()], "bits": [blocks.tobytes()]})

    hashed = words.select("word").mapInArrow(hash_words, "length long, part long, hash long")
    return hashed.groupBy("length", "part").applyInArrow(fill, "length long, part long, bits binary"), layout


def near_words(vocabulary: DataFrame, filter_bytes: int = 128 << 20) -> DataFrame:
    """``(word, n, near, near_n)``: each two words that differ by one letter, once.

    ``vocabulary`` holds distinct words as ``(word, n)`` and is read several times, so it should be
    a written table.
    """
    spark = vocabulary.sparkSession
    vocabulary = vocabulary.select("word", "n")
    sizes = dict(vocabulary.groupBy(F.length("word").cast("long")).count().collect())
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct()
    alphabet = sorted({ord(row["c"]) for row in letters.collect() if row["c"]})
    filters, layout = build_filters(vocabulary, sizes)
    path = run_dir(spark, "spelling")
    filters.write.parquet(f"{path}/filters")
    filters = spark.read.schema("length long, part long, bits binary").parquet(f"{path}/filters")

    def probe(loaded):
        def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {key: np.frombuffer(bits, np.uint64).reshape(-1, 8) for key, bits in loaded.value.items()}
            lengths = {length for length, _ in filters}

            def hits(length: int, hashes: np.ndarray) -> np.ndarray:
                hashes = _mix(hashes)
                cuts, blocks = layout[length]
                parts = hashes >> np.uint64(32) >> np.uint64(32 - cuts)
                found = []
                for part in range(1 << cuts):
                    if (length, part) in filters:
                        at = np.flatnonzero(parts == part) if cuts else np.arange(len(hashes))
                        for lane in range(8):  # Most texts are gone after one or two of the eight numbers.
                            h = hashes[at]
                            bit = (h * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(6 * lane + 10)) & np.uint64(63)
                            words = filters[length, part][(h >> np.uint64(8)) % np.uint64(blocks), lane]
                            at = at[(words >> bit & np.uint64(1)).astype(bool)]
                        found.append(at)
                return np.concatenate(found) if found else np.zeros(0, np.int64)

            for batch in batches:
                counts = dict(zip(batch["word"].to_pylist(), batch["n"].to_pylist()))
                for words, codes in _by_length(list(counts)):
                    length, found = codes.shape[1], []
                    powers = _powers(length)
                    terms = codes * powers
                    whole = terms.sum(axis=1, dtype=np.uint64)
                    if length in lengths:
                        for letter in alphabet:
                            row, place = np.nonzero(codes < letter)
                            changed = whole[row] + (np.uint64(letter) - codes[row, place]) * powers[place]
                            for at in hits(length, changed):
                                word, i = words[row[at]], place[at]
                                found.append((word, word[:i] + chr(letter) + word[i + 1:]))
                    if length - 1 in lengths:
                        # Without letter i, the letters after it move down one place.
                        before = np.cumsum(terms, axis=1) - terms
                        moved = codes[:, 1:] * powers[:-1]
                        after = np.zeros_like(terms)
                        after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1)[:, ::-1]
                        first = np.ones(codes.shape, bool)  # Equal letters in a row: deleting any gives one text.
                        first[:, 1:] = codes[:, 1:] != codes[:, :-1]
                        row, place = np.nonzero(first)
                        for at in hits(length - 1, (before + after)[row, place]):
                            word, i = words[row[at]], place[at]
                            found.append((word, word[:i] + word[i + 1:]))
                    if found:
                        source, target = zip(*found)
                        yield pa.RecordBatch.from_pydict(
                            {"word": source, "n": [counts[w] for w in source], "near": target})

        return edits

    # Passes: parts of filters that together stay within the broadcast bound.
    passes, room = [], 0
    for length in sorted(layout):
        cuts, blocks = layout[length]
        for part in range(1 << cuts):
            if room < blocks * 64:
                passes.append([])
                room = filter_bytes
            passes[-1].append((length, part))
            room -= blocks * 64
    for number, units in enumerate(passes):
        lengths = sorted({length for length, _ in units})
        first, last = ((length << 32) + part for length, part in (units[0], units[-1]))
        rows = filters.where((F.shiftleft("length", 32) + F.col("part")).between(first, last))
        loaded = spark.sparkContext.broadcast({(r["length"], r["part"]): bytes(r["bits"]) for r in rows.collect()})
        words = vocabulary.where(F.length("word").between(lengths[0], lengths[-1] + 1))
        words.mapInArrow(probe(loaded), "word string, n long, near string").write.parquet(f"{path}/hits/{number}")
        loaded.destroy()
    hits = spark.read.schema("word string, n long, near string").parquet(
        *[f"{path}/hits/{number}" for number in range(len(passes))]) if passes else spark.createDataFrame(
        [], "word string, n long, near string")
    return hits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select(
        "word", "n", "near", "near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)`` without cycles: the last word when following forms.

    Each step doubles how far all words look ahead, so long chains take few steps.
    """
    spark = forms.sparkSession
    path, step = run_dir(spark, "forms"), 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{path}/{step}")
    while True:
        ahead = spark.read.parquet(f"{path}/{step}")
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not ahead.join(further, "root", "left_semi").take(1):
            return ahead
        step += 1
        ahead.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")).write.parquet(f"{path}/{step}")


def spelling_variants(counts: DataFrame, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word that occurs at least ``min_count`` times.

    ``counts`` holds distinct words as ``(word, n)``. Words are near if they differ by one inserted,
    deleted or replaced code point. The form of a word is its most frequent near word, if that is at
    least ``ratio`` times as frequent, else null; of equally frequent ones the first in code-point
    order. The root is reached by following forms. Null words are left out.
    """
    spark = counts.sparkSession
    path = run_dir(spark, "spelling")
    counts.where((F.col("n") >= min_count) & F.col("word").isNotNull()).select("word", "n").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    pairs = near_words(words)
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("top"))
    fits = -F.col("top.col1") >= ratio * F.col("n")
    (words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, -F.col("top.col1")).alias("form_n")).write.parquet(f"{path}/forms"))
    found = spark.read.parquet(f"{path}/forms")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
