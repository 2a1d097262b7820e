"""Prefix token counts against the tokenizer itself, on every beginning of made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from labelflow.llm.tokens import chars_within, tokens_before, with_prefix_counts

TEXTS = ["", " ", "the theme of these themes", "  two  spaces   three", "naïve Æther 世界 😀\n\ttabs", "<s> </s> ▁ 0159",
         "x" * 70, " " * 40 + "end", "straße " * 5]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_prefix_matches_the_tokenizer(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("abeht iner  é世\n0.", k=rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    ends = with_prefix_counts(docs, model_file).select(
        "text", "n_tokens", "token_steps", F.explode(F.sequence(F.lit(0), F.length("text"))).alias("end"))
    found = ends.select("text", "n_tokens", "end", tokens_before("token_steps", F.col("end")).alias("n")).collect()
    assert len(found) == sum(len(t) + 1 for t in texts)
    for row in found:
        assert row.n == len(model.encode(row.text[:row.end])), (row.text, row.end)
        assert row.n_tokens == len(model.encode(row.text))


def test_longest_beginning_within_a_budget(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for budget in (0, 1, 5, 1000):
        rows = with_prefix_counts(docs, model_file).select("text", chars_within("token_steps", budget).alias("n")).collect()
        for text, n in rows:
            assert n == max(i for i in range(len(text) + 1) if len(model.encode(text[:i])) <= budget)


def test_nulls_long_texts_repeats_and_clashing_columns(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    long_text = "token counting " * 40_000
    rows = [(1, None, "a"), (1, None, "a"), (None, "", None), (2, long_text, "b")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    found = with_prefix_counts(docs, model_file)
    assert found.columns == ["doc_id", "text", "n_tokens", "token_steps"]
    expected = len(SentencePieceProcessor(model_file=model_file).encode(long_text))
    assert sorted(r.n_tokens for r in found.collect()) == [0, 0, 0, expected]
    assert with_prefix_counts(docs.limit(0), model_file).count() == 0
