"""Spelling variants against a comparison of all words with each other."""

import random

import pytest

from labelflow.llm.spelling import near_words, spelling_variants, word_counts


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _expected(counts, ratio=10):
    forms, near = {}, {w: [v for v in counts if _near(w, v)] for w in counts}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    rows = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, n, len(near[word]), counts.get(forms[word]))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_forms_and_roots_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    counts = {"".join(rng.choices("abé", k=rng.randint(3, 7))): 10 ** rng.randint(0, 5) + 1 for _ in range(250)}
    counts |= {"z" * 500: 3, "z" * 499: 50, "𝒳aa": 2, "aa": 40}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(words).collect()}
    assert found == _expected(counts)
    assert any(form and root != form for form, root, *_ in found.values())


def test_small_filter_passes_lose_no_pair(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(4, 8))) for _ in range(120)})
    table = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    pairs = [tuple(sorted((r.word, r.near))) for r in near_words(table, filter_bytes=256).collect()]
    assert sorted(pairs) == [(a, b) for a in words for b in words if a < b and _near(a, b)]


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Straßen, STRASSEN strassen x1y"), (2, None), (3, ""), (3, "ÀB-àb " + "strassen " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.word: r.n for r in word_counts(docs, min_chars=2).collect()}
    assert found == {"straßen": 1, "strassen": 30_002, "Àb": 1, "àb": 1}


def test_empty_vocabulary_and_null_words(spark):
    rows = spark.createDataFrame([(None, 5), ("single", 1)], "word string, n long")
    assert spelling_variants(rows).count() == 0
