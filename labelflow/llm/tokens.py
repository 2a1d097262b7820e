"""Token counts of every prefix of a text, for SentencePiece BPE vocabularies with byte fallback.

The tokens of a text's beginning are the tokens of a shorter beginning and one last token. So one
pass over the text finds the last token at every position: the only vocabulary piece that ends there
and that merging would leave next to the last token before it. The counts are kept as one signed
byte for each code point, the change of the count by that code point. Questions about truncation and
budgets are answered from these bytes, without encoding anything again.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.session import read_table

SPACE = "▁"


class PrefixCounter:
    """Changes of the token count along texts.

    No piece holds a space after another character, so a text is a row of independent words, each
    with the spaces before it. Words met before are remembered, up to ``memory`` characters.
    """

    def __init__(self, model_file: str, memory: int = 3_000_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.start = self.model.get_piece_size()  # Stands for the token before the first one of a word.
        self.pieces = {self.model.id_to_piece(i).replace(SPACE, " "): i for i in range(self.start) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        if any(" " in piece.lstrip(" ") or not self.pieces.keys() >= set(piece) for piece in self.pieces):
            raise ValueError("pieces need their characters as pieces, and no space after another character")
        nodes = {"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = sorted((nodes[text[:-1]] << 21 | ord(text[-1]), node) for text, node in nodes.items() if text)
        self.edges, self.targets = np.array(edges, np.int64).T.copy()
        self.piece_at = np.array([self.pieces.get(text, -1) for text in nodes])
        # A character that no piece holds keeps the space put before every text away from the tokens compared.
        self.wall = next(chr(c) for c in range(0xE000, 0xF8FF) if chr(c) not in self.pieces)
        self.texts = {i: piece for piece, i in self.pieces.items()} | {self.start: ""}
        self.pairs, self.allowed = np.array([-1]), np.array([False])
        self.memory, self.size, self.known = memory, 0, {}

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the text of two tokens is encoded as these two; each pair is tried once."""
        keys = left * (self.start + 1) + right
        at = np.searchsorted(self.pairs, keys)
        missing = self.pairs[np.minimum(at, len(self.pairs) - 1)] != keys
        if missing.any():
            new = np.sort(keys[missing])
            new = new[np.diff(new, prepend=-1) > 0]
            pairs = [divmod(key, self.start + 1) for key in new.tolist()]
            found = self.model.encode([self.wall + self.texts[a] + self.texts[b] for a, b in pairs], num_threads=1)
            skip = len(self.model.encode(self.wall))
            fits = [ids[skip:] == ([b] if a == self.start else [a, b]) for ids, (a, b) in zip(found, pairs)]
            at = np.searchsorted(self.pairs, new)
            self.pairs, self.allowed = np.insert(self.pairs, at, new), np.insert(self.allowed, at, fits)
            at = np.searchsorted(self.pairs, keys)
        return self.allowed[at]

    def learn(self, words: list[str]) -> None:
        """Remember the count changes of new words, found for all words together, position by position."""
        lengths = np.array([len(w) for w in words])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(lengths)
        word_end = np.repeat(ends, lengths)
        place = np.arange(len(chars)) - np.repeat(ends - lengths, lengths)
        # All pieces in the words: follow the tree of pieces from every position at once.
        begin, node, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
        for size in range(1, len(self.edges)):
            keys = node << 21 | chars[begin + size - 1]
            at = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
            inside = self.edges[at] == keys
            if size == 1:
                foreign = np.flatnonzero(~inside)
            begin, node = begin[inside], self.targets[at[inside]]
            whole = self.piece_at[node] >= 0
            found.append((begin[whole], begin[whole] + size - 1, self.piece_at[node[whole]]))
            more = begin + size < word_end[begin]
            begin, node = begin[more], node[more]
            if not len(begin):
                break
        first, last, piece = map(np.concatenate, zip(*found))
        order = np.argsort(place[last], kind="stable")
        first, last, piece = first[order], last[order], piece[order]
        foreign = foreign[np.argsort(place[foreign], kind="stable")]
        rounds = np.arange(lengths.max() + 1)
        cuts, foreign_cuts = np.searchsorted(place[last], rounds), np.searchsorted(place[foreign], rounds)
        token, count = np.full(len(chars), self.start), np.zeros(len(chars), np.int64)
        for i in range(len(rounds) - 1):
            rows = foreign[foreign_cuts[i]:foreign_cuts[i + 1]]  # Written as UTF-8 bytes, which merge with nothing.
            width = 1 + (chars[rows] > 0x7F) + (chars[rows] > 0x7FF) + (chars[rows] > 0xFFFF)
            count[rows] = width + (count[rows - 1] if i else 0)
            a, b, p = (x[cuts[i]:cuts[i + 1]] for x in (first, last, piece))
            inner = place[a] > 0
            fits = self.neighbours(np.where(inner, token[a - 1], self.start), p)
            token[b[fits]], count[b[fits]] = p[fits], 1 + np.where(inner, count[a - 1], 0)[fits]
        steps = np.where(place > 0, np.diff(count, prepend=0), count).astype(np.int8).tobytes()
        self.known.update((w, steps[e - len(w):e]) for w, e in zip(words, ends.tolist()))
        self.size += len(steps)

    def steps(self, texts: list[str]) -> list[bytes]:
        """For each text, one signed byte for each code point: the change of the token count."""
        if self.size > self.memory:
            self.size, self.known = 0, {}
        split = [re.findall(" +[^ ]*", " " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self.learn(list(new))
        joined = [b"".join(map(self.known.__getitem__, words)) for words in split]
        # The space put before a text is no code point of it: its token counts for the first one.
        return [np.frombuffer(s[:2], np.int8).sum(dtype=np.int8).tobytes() + s[2:] if s else s for s in joined]


def with_prefix_counts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_steps``, the counts of all prefixes of ``text``.

    Tokens are those of the SentencePiece model without begin and end tokens. Null and empty texts
    have no tokens. Columns of ``docs`` named ``n_tokens`` or ``token_steps`` are replaced. Repeated
    rows are kept, and an empty table gives an empty result.
    """

    @F.pandas_udf("n_tokens long, token_steps binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        if not counters:
            counters.append(PrefixCounter(model_file))
        steps, group, size = [], [], 0
        for text in [*texts, None]:
            group.append(text or "")
            size += len(group[-1])
            if size > 500_000 or len(steps) + len(group) > len(texts):
                steps += counters[0].steps(group)
                group, size = [], 0
        steps = steps[:len(texts)]
        return pd.DataFrame({"n_tokens": [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps],
                             "token_steps": steps})

    counters: list[PrefixCounter] = []  # Filled once in each task.
    found = docs.drop("n_tokens", "token_steps").withColumn("_counted", count(F.col(text)))
    return found.select("*", "_counted.*").drop("_counted")


def tokens_before(steps: Column | str, chars: Column | int) -> Column:
    """Tokens of the first ``chars`` code points of a text, from its ``token_steps``."""

    @F.pandas_udf("long")
    def count(stored: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[:max(n, 0)].sum(dtype=np.int64))
                          for s, n in zip(stored, lengths)], dtype="int64")

    return count(steps, chars if isinstance(chars, Column) else F.lit(chars))


def chars_within(steps: Column | str, budget: Column | int) -> Column:
    """Code points of the longest beginning of a text that has at most ``budget`` tokens."""

    @F.pandas_udf("long")
    def longest(stored: pd.Series, budgets: pd.Series) -> pd.Series:
        found = []
        for s, limit in zip(stored, budgets):
            fits = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= limit)
            found.append(int(fits[-1]) + 1 if len(fits) else 0)
        return pd.Series(found, dtype="int64")

    return longest(steps, budget if isinstance(budget, Column) else F.lit(budget))


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Token count of every document, and how much of its text fits into ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_prefix_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"), chars_within("token_steps", limit).alias("chars_in_limit"))
