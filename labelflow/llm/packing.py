"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.session import read_table


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the leftmost bin with room.

    A tournament tree holds the largest free space of every subtree, so a search takes log(n) steps.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    tree = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


class WordEncoder:
    """Token ids of texts for tokenizers that cut at spaces, digits and ends of words and ignore ASCII case.

    Such a text has the tokens of its parts in a row, so each distinct part is encoded once and
    remembered, up to ``memory`` characters. Texts with a special token of the tokenizer are encoded whole.
    Words of the letters a to z go straight to the vocabulary, without normalizing and cutting, if the
    tokenizer leaves such words as they are.
    """

    #: Runs of Latin letters, digits, and punctuation. Words with apostrophes or other characters, which may
    #: join their neighbours, stay whole from there on.
    PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\x00-\x7F]|\Z)|[0-9](?=[\x00-\x7F]|\Z)"
                       r"|[!-&(-/:-@\[-`{-~]++(?=[A-Za-z0-9 \t\n\r]|\Z)|[^ \t\n\r]+")

    #: Words that show whether a tokenizer changes or marks plain words.
    PROBES = ("a", "the", "abcdefghijklmnopqrstuvwxyz", "zyxwvutsrqponmlkjihgfedcba")

    def __init__(self, tokenizer, memory: int = 8_000_000):
        self.tokenizer, self.memory, self.size, self.known = tokenizer, memory, 0, {}
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.plain = type(tokenizer)(tokenizer.model)
        if any(self.ids(self.plain, [word]) != self.ids(tokenizer, [word]) for word in self.PROBES):
            self.plain = tokenizer

    @staticmethod
    def ids(tokenizer, parts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def parts(self, text: str) -> list[str]:
        if any(token in text for token in self.special):
            return [text]
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:  # Beyond Latin-1, lower case can depend on neighbours.
            return self.PARTS.findall(text)
        return self.PARTS.findall(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if self.size > self.memory:
            self.size, self.known = 0, {}
        split = [self.parts(text) for text in texts]
        new = set().union(*split).difference(self.known)
        words = [part for part in new if part.isascii() and part.isalpha() and part.islower()]
        others = list(new.difference(words))
        self.known.update(zip(words, self.ids(self.plain, words)))
        self.known.update(zip(others, self.ids(self.tokenizer, others)))
        self.size += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks find with the words that it knows."""
    from tokenizers import Tokenizer

    return WordEncoder(Tokenizer.from_file(tokenizer_file))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
                 by_word: bool = False) -> DataFrame:
    """Token ids of all documents in pieces of at most ``capacity``.

    Returns ``doc_id, start, length, ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens`` and
    ``row``, which pieces of one document share. ``end_id`` follows every document; null texts count as
    empty, so each row of ``docs`` has at least one piece. ``by_word`` encodes repeated words once; set it
    only for tokenizers that ``WordEncoder`` allows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = word_encoder(tokenizer_file)
        for batch in batches:
            for begin in range(0, len(batch), 64):
                part = batch.slice(begin, 64)
                texts = [t or "" for t in part["text"].to_pylist()]
                out = []
                encoded = words.encode(texts) if by_word else [
                    np.array(e.ids, "<u4").tobytes() for e in words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                for at, found in enumerate(encoded):
                    ids = found + end_id.to_bytes(4, "little")
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        out.append((at, start // 4, len(piece) // 4, piece, len(ids) // 4))
                at, start, length, ids, total = map(list, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(at)), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                     pa.array(total), part["row"].take(pa.array(at))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "row"])

    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, row long")


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 4096, seed: int = 11) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of ``row``.

    Documents are dealt at random into ``groups``, and each group is packed alone. Pieces need a
    ``length`` of at most ``capacity``; their other columns are kept.
    """
    def pack(key: tuple, members: pa.Table) -> pa.Table:
        word_encoder.cache_clear()
        pa.default_memory_pool().release_unused()  # What encoding and earlier groups left behind.
        bins, offsets = first_fit_decreasing(members["length"].to_numpy(), capacity)
        return (members.drop_columns(["row", "part"]).append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.drop("row").schema]
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(pack, ", ".join([*kept, "sequence_id long", "offset long"]))


def group_count(docs: DataFrame, chars_per_group: int = 16_000_000) -> int:
    """How many groups of about ``chars_per_group`` characters the texts of ``docs`` make."""
    return int((docs.agg(F.sum(F.length("text") + 1)).first()[0] or 0) // chars_per_group) + 1


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
                   by_word: bool = False) -> DataFrame:
    """Pieces of all documents (see ``token_pieces``) with their place in a sequence.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``; no row for an empty table.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity, end_id, by_word), group_count(docs), capacity)


def word_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4,096 tokens, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, word_tokenizer(), by_word=True).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "row")
    return pack_pieces(pieces, group_count(docs))
