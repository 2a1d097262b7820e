"""Near duplicates, components, benchmark passages and licenses against brute-force versions."""

import random

from pyspark.sql import functions as F

from labelflow.llm.components import connected_components
from labelflow.llm.decontaminate import edits_within, find_passages
from labelflow.llm.licenses import NOTICES, PHRASES, STATEMENTS, scan_licenses
from labelflow.llm.simhash import linked_fingerprints, near_duplicate_groups
from labelflow.llm.spotsigs import likeness, signatures, with_near_class, with_next_text


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    ordered = sorted(nodes)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_all_fingerprints_in_range(spark):
    rng = random.Random(3)
    values = {0, -1, -(1 << 63)}
    while len(values) < 120:
        value = rng.getrandbits(63)
        for _ in range(5):
            values.add(value)
            value ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"))
    found = {r.node: r.root for r in connected_components(edges).collect()}
    mask = (1 << 64) - 1
    expected = _components(values, lambda a, b: ((a ^ b) & mask).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == expected


def test_copies_and_empty_texts_form_groups(spark):
    text = "one two three four five six"
    rows = [(5, text), (2, text.upper()), (9, "other words entirely here"), (4, None), (3, " \n"), (3, " \n"), (None, text)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 2), (2, 2), (3, 3), (3, 3), (4, 3), (5, 2), (9, 9)]


def test_edit_distance_to_a_part():
    assert edits_within(b"abcdef", b"xxabcdefxx", 0) == 0
    assert edits_within(b"abcdef", b"xxabdefxx", 2) == 1
    assert edits_within(b"abcdef", b"xxabzdeyfxx", 2) == 2
    assert edits_within(b"abcdef", b"uvwxyz", 2) is None


def test_passages_within_the_edit_budget(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijkl", k=5)) for _ in range(400)]
    passage = " ".join(words[:30])
    edited = passage[:40] + "zz" + passage[41:100] + passage[103:]
    half = " ".join(words[:15])
    filler = " ".join(words[100:300])
    docs = [(1, f"{filler} {passage.upper()}! {filler}"), (2, f"{filler} {edited} {filler}"), (3, f"{filler} {half} {filler}"),
            (4, None), (5, ""), (6, passage)]
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "..."), (7, passage)], "item_id long, text string")
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in found} == {
        1: [(7, 0)], 2: [(7, 5)], 3: [], 4: [], 5: [], 6: [(7, 0)]}


def _fewest_edits(passage, text):
    """Edit distance of ``passage`` to its nearest part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_passages_of_any_length_match_the_full_edit_distance(spark):
    rng = random.Random(8)
    passages = ["".join(rng.choices("abcdefgh", k=n)) for n in [*range(1, 41), 60, 90, 120, 160, 200]]
    docs = []
    for passage in passages:
        for edits in (0, int(0.08 * len(passage)), int(0.08 * len(passage)) + 1):
            copy = list(passage)
            for _ in range(edits):
                at = rng.randrange(len(copy)) if copy else 0
                copy[at:at + rng.randint(0, 1)] = rng.choices("abcdefgh", k=rng.randint(0, 1))
            around = ["".join(rng.choices("abcdefgh", k=rng.choice([0, 1, 30]))) for _ in range(2)]
            docs.append((len(docs), around[0] + "".join(copy) + around[1]))
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    mine = {(r.doc_id, x.item_id): x.edits for r in found for x in r.leaks}
    expected = {(d, i): n for d, text in docs for i, p in enumerate(passages)
                if (n := _fewest_edits(p, text)) <= int(0.08 * len(p))}
    assert mine == expected


def test_license_phrases_at_block_borders(spark):
    texts = {i: "word " * i + "MIT License" for i in (0, 30, 31, 32, 63, 64)}
    texts |= {100: "apache license apache-license", 101: "gnu public general license", 102: None, 103: "cc (BY)"}
    docs = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], "doc_id long, text string, label string")
    rows, matches = scan_licenses(docs, PHRASES)
    found = rows.join(matches, "row").select("doc_id", "label", "start").collect()
    assert sorted(map(tuple, found)) == [(i, "mit", i) for i in (0, 30, 31, 32, 63, 64)] + [
        (100, "apache", 0), (100, "apache", 2), (103, "cc-by", 0)]
    assert rows.count() == len(texts)


def test_license_notices_match_plain_containment(spark):
    rng = random.Random(9)
    templates = NOTICES + STATEMENTS
    texts = ["This work is licensed under the GNU General Public License, version 3.", "Released under the MIT License."]
    for _ in range(150):
        words = rng.choices(["x", "y", "under", "license"], k=rng.randint(0, 150))
        for word in rng.choice(templates).words.split():
            if rng.random() < 0.9:
                at = rng.randint(0, min(len(words), 60))
                words.insert(at, word)
        texts.append(" ".join(words))
    _, matches = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), templates)
    found = {(r.row, r.label) for r in matches.collect()}
    expected = set()
    for row, text in enumerate(texts):
        words = text.lower().replace(",", "").replace(".", "").split()
        for begin in range(-32, len(words), 32):
            block = set(words[max(begin, 0):begin + 64])
            expected |= {(row, t.label) for t in templates if 10 * len(block & {*t.words.split()}) >= 8 * len({*t.words.split()})}
    assert found == expected and {(0, "gpl-notice"), (1, "mit-notice")} <= found


def test_spot_signatures(spark):
    rows = [("the quick brown fox is in the garden", "the quick brown fox was in the garden"), (None, ""), ("x y", "z")]
    found = spark.createDataFrame(rows, "a string, b string").select(
        likeness(signatures(F.col("a")), signatures(F.col("b"))).alias("near")).collect()
    assert 0 < found[0].near < 1 and found[1].near == 1 and found[2].near == 0


def test_next_text_wraps_around_over_buckets(spark):
    docs = spark.createDataFrame([(i * 3, f"t{i}") for i in range(50)], "doc_id long, text string")
    for size in (1000, 7):
        found = {r.text: r.next_text for r in with_next_text(docs, size).collect()}
        assert found == {f"t{i}": f"t{(i - 1) % 50}" for i in range(50)}


def test_near_copies_anywhere_share_a_class(spark):
    rng = random.Random(5)
    sets = [sorted(rng.sample(range(-500, 500), rng.randint(1, 60))) for _ in range(60)]
    for i in range(240):
        near = set(sets[rng.randrange(len(sets))])
        for _ in range(rng.randint(0, 1 + len(near) // 8)):
            near ^= {rng.randint(-500, 500)}
        sets.append(sorted(near or {0}))
    rows = [(i * 7 % 300, s) for i, s in enumerate(sets)]
    found = with_near_class(spark.createDataFrame(rows, "doc_id long, s array<int>")).collect()
    by_id = {i: set(s) for i, s in rows}
    expected = _components(by_id, lambda a, b: 100 * len(by_id[a] & by_id[b]) >= 80 * len(by_id[a] | by_id[b]))
    assert {r.doc_id: r.near_class for r in found} == expected and len(found) == 300
    assert 60 < len(set(expected.values())) < 290
