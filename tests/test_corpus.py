import re
from collections import Counter, defaultdict

import pytest

from labelflow.functions.porter2 import stem
from labelflow.operators import corpus

# Standard Snowball English examples.
STEMS = {
    "running": "run", "stories": "stori", "films": "film", "generously": "generous", "happiness": "happi",
    "caresses": "caress", "ponies": "poni", "ties": "tie", "agreed": "agre", "hopping": "hop",
    "relational": "relat", "conditional": "condit", "vietnamization": "vietnam", "triplicate": "triplic",
    "adjustment": "adjust", "communism": "communism", "consolatory": "consolatori", "knightly": "knight",
    "dying": "die", "news": "news", "succeeded": "succeed", "skies": "sky", "gas": "gas", "gaps": "gap",
}


@pytest.mark.parametrize("word,expected", sorted(STEMS.items()))
def test_stemmer(word, expected):
    assert stem(word) == expected


def brute_prepare(docs, stops):
    def words(t):
        t = re.sub(r"[^\w\s]|[\d_]", "", t.lower())
        return t.split()

    stopset = {w for s in stops for w in words(s)}
    counts = defaultdict(Counter)
    for doc_id, text in docs:
        for w in words(text):
            if w in stopset:
                continue
            s = stem(w)
            if len(s) >= 3:
                counts[doc_id][s] += 1
    df = Counter(t for c in counts.values() for t in c)
    kept = sorted(t for t, n in df.items() if n >= 2)
    ids = {t: i + 1 for i, t in enumerate(kept)}
    return {(d, ids[t], t, n) for d, c in counts.items() for t, n in c.items() if t in ids}


def test_prepare_matches_plain_python(spark):
    # Made-up snippets: accents, digits, punctuation, repeats, blank and junk lines.
    docs = [(1, "Running films were charming, the films!"), (2, "A charming film; running 100% of it"),
            (3, "   "), (4, "..."), (5, "Café crème, café noir"), (6, "CAFÉ stories and stories"),
            (7, "the stories ran"), (8, "\"Unmatched quote and the run")]
    stops = ["the", " and", "It's", "A"]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    s = spark.createDataFrame([(t, "base") for t in stops], "term string, list string")
    vocab, doc_terms = corpus.prune(corpus.term_counts(d, s))
    got = {(r["doc_id"], r["term_id"], r["term"], r["n"]) for r in doc_terms.collect()}
    assert got == brute_prepare(docs, stops)
    v = vocab.orderBy("term_id").collect()
    assert [r["term_id"] for r in v] == list(range(1, len(v) + 1))
    assert [r["term"] for r in v] == sorted(r["term"] for r in v)
    lengths = {r["doc_id"]: (r["n_tokens"], r["n_terms"]) for r in corpus.doc_lengths(doc_terms).collect()}
    assert all(nt >= 1 for _, nt in lengths.values())


def test_dense_ids_over_several_buckets(spark):
    values = spark.createDataFrame([(f"t{i:04d}",) for i in range(500)], "term string")
    ids = corpus.dense_ids(values, "term", "term_id", per_bucket=37).orderBy("term").collect()
    assert [r["term_id"] for r in ids] == list(range(1, 501))


def test_word_stems_merge_case(spark):
    d = spark.createDataFrame([(1, "Stories story STORIES"), (2, "stories")], "doc_id long, text string")
    rows = {r["word"]: r for r in corpus.word_stems(d).collect()}
    assert rows["stories"]["n_tokens"] == 3 and rows["stories"]["n_docs"] == 2
    assert rows["stories"]["stem"] == "stori" and rows["story"]["stem"] == "stori"
