"""Packing, sharding, chat formatting and archives: exact round trips on small rows."""

import gzip
import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelflow.llm.chat import format_chats, read_turns, trained_text
from labelflow.llm.packing import WordEncoder, first_fit_decreasing, pack_documents, word_tokenizer
from labelflow.llm.sharding import shuffle_into_shards
from labelflow.llm.warc import build_index, look_up, payload_digest, read_index, url_key, write_archives


def test_first_fit_matches_a_plain_scan():
    lengths = np.random.default_rng(1).integers(1, 101, 300)
    bins, offsets = first_fit_decreasing(lengths, 100)
    used = []
    for item in np.argsort(-lengths, kind="stable"):
        place = next((b for b, u in enumerate(used) if u + lengths[item] <= 100), len(used))
        if place == len(used):
            used.append(0)
        assert (bins[item], offsets[item]) == (place, used[place])
        used[place] += lengths[item]


#: Made-up strings of characters that tokenizers treat apart: marks, apostrophes, digits, odd spaces.
ODD = " ".join("".join(random.Random(n).choices("aTs'\u2019\u0301,.%<|1\u0130\u03A3\u00E9\u00D7\u0663\x1c\x0b\xa0\n\t", k=9))
               for n in range(3000))


@pytest.mark.parametrize("by_word", [False, True])
def test_packed_ids_are_the_documents_tokens(spark, by_word):
    from tokenizers import Tokenizer

    texts = {1: "hello world " * 40, 2: None, 3: "", 4: "one two three",
             5: "  Don't\tstop\n e\u0301 \u0301e \x1c <|endoftext|>x 123 ", 6: ODD}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()] + [(None, "x", 0)], "doc_id long, text string, part int")
    pieces = pack_documents(docs, word_tokenizer(), capacity=16, by_word=by_word).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for doc_id, text in texts.items():
        mine = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        ids = np.frombuffer(b"".join(i for _, i in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 16


def test_plain_words_skip_normalizing_only_where_that_changes_nothing():
    from tokenizers import Tokenizer, normalizers

    tokenizer = Tokenizer.from_file(word_tokenizer())
    texts = ["plain words and straße, naïve l'été 42", "unhappily re-read"]
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    words = WordEncoder(tokenizer)
    assert words.plain is not tokenizer and words.encode(texts) == expected
    marking = Tokenizer.from_file(word_tokenizer())
    marking.normalizer = normalizers.Prepend("x")
    assert WordEncoder(marking).plain is marking


def test_shards_differ_by_one_row_at_most(spark):
    rows = [(None if i % 3 == 0 else i, "same" if i % 2 else None, i) for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").withColumn("n", F.col("shard"))
    found = shuffle_into_shards(docs, 7, bucket_bytes=700).collect()
    assert sorted(r.n for r in found) == list(range(101))
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {14, 15}
    assert [r.n for r in found] != sorted(r.n for r in found)
    assert shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_chats_are_read_back(spark):
    # Made-up turns; some hold the template's own marks.
    turns = {1: [("user", "hi <|=user|> ~1 ~"), ("assistant", "<"), ("assistant", "|> b"), ("user", "")],
             2: [("a|>b", "x\ny"), ("assistant", "~0~2<|")], 3: [("a<", "hi"), ("|", "> <"), ("<|", "|")]}
    rows = [(c, i, r, t or None) for c, ts in turns.items() for i, (r, t) in enumerate(ts)]
    chats = format_chats(spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string"))
    found = chats.select("conv_id", "formatted", read_turns("formatted").alias("t"), trained_text("segments").alias("x")).collect()
    assert {r.conv_id: [tuple(t) for t in r.t] for r in found} == turns
    assert {r.conv_id: r.x for r in found} == {1: "<|> b", 2: "~0~2<|", 3: ""}
    assert all(r.formatted.count("<|+") == (r.conv_id == 1) for r in found)


def test_archives_and_index(spark, scratch):
    page = "<p>é\r\n\r\nWARC/1.0\r\n</p>"
    rows = [(1, "http://b.example.com/x y", page), (2, "https://a.example.com/?q=1", page), (3, "http://b.example.com/x", ""),
            (4, None, None), (5, "http://[bad", "z"), (None, "http://c.org", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/archives", file_bytes=600)
    build_index(spark, f"{scratch}/archives", f"{scratch}/index", block_lines=2)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in read_index(spark, f"{scratch}/index").collect()}
    size = len(page.encode())
    assert found == {1: ("revisit", 2, size), 2: ("response", None, size), 3: ("revisit", 4, 0), 4: ("response", None, 0),
                     5: ("response", None, 1), None: ("revisit", 2, size)}
    hits = look_up(spark, f"{scratch}/index", ["http://a.example.com/?q=1", "http://nowhere.net"]).collect()
    assert [r.page_id for r in hits] == [2]
    assert bytes(hits[0].record).endswith(page.encode() + b"\r\n\r\n")


def test_records_over_several_members(spark, scratch):
    # Noise, so that members are long, and a page far over the size of one member.
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz\u00e9\0\n", k=300_000))
    texts = {1: noise * 60, 2: "x", 3: noise}
    pages = spark.createDataFrame([(k, f"http://a.org/{k}", v) for k, v in texts.items()], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/large")
    build_index(spark, f"{scratch}/large", f"{scratch}/large_index")
    found = {r.page_id: r for r in look_up(spark, f"{scratch}/large_index", [f"http://a.org/{k}" for k in texts]).collect()}
    for page_id, text in texts.items():
        assert bytes(found[page_id].record).endswith(b"\r\n\r\n" + text.encode() + b"\r\n\r\n")
        assert found[page_id].payload_digest == payload_digest(text.encode())
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in sorted(Path(f"{scratch}/large").glob("part-*")))
    assert whole.count(b"WARC/1.0\r\n") == 3


def test_url_keys_reverse_the_host():
    assert json.dumps(url_key("HTTP://www.Example.com/A?b")) == '"com,example,www)/a?b"'
