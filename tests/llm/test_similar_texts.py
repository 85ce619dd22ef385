"""Near-copy operators against brute-force comparisons on made-up texts."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from caseflow.llm import features, jaccard_join, similar_sets


def components(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def made_up_texts(seed=5):
    """Originals, copies with some words changed, one large group of near copies, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghiéü", k=5))
    texts = []
    for size, copies in ((60, 6), (200, 5), (8, 3), (3, 2), (120, 40)):
        for _ in range(4 if copies < 40 else 1):
            base = [word() for _ in range(size)]
            for _ in range(copies):
                new = list(base)
                for _ in range(rng.choice((0, 1, 2, 6))):
                    new[rng.randrange(size)] = word()
                texts.append(" ".join(new))
    return texts + [None, "", "!!!", "!!!", "One", "one", texts[0], texts[0].upper()]


@pytest.mark.parametrize("block", [400, 7])
def test_near_copies_finds_all_links(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK", block)
    texts = dict(enumerate(made_up_texts()))
    sets = {i: shingles(t or "") for i, t in texts.items()}
    edges = [(a, b) for a, b in itertools.combinations(texts, 2) if sets[a] and sets[b] and jaccard(sets[a], sets[b]) >= 0.8]
    root = components(texts, edges)
    largest = {r: max(i for i in texts if root[i] == r) for r in root.values()}
    links = Counter(x for e in edges for x in e)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["group_id"], r["links"]) for r in jaccard_join.near_copies(docs).collect()}
    assert got == {i: (largest[root[i]], links[i]) for i in texts}


def test_drop_near_copies_keeps_one_of_each_group_and_every_column(spark):
    same = "one two three four five six seven eight nine ten"
    rows = [(1, same, "x"), (2, same.upper(), "y"), (None, same, "z"), (None, "something else altogether", "u"), (None, None, None), (4, "", "v")]
    docs = spark.createDataFrame([(*r, r[2]) for r in rows], "doc_id long, text string, node string, _id string")
    rows = [(*r, r[2]) for r in rows]
    assert sorted(jaccard_join.drop_near_copies(docs).collect(), key=str) == sorted((rows[i] for i in (1, 3, 4, 5)), key=str)


def alike(a, b):
    """Whether two lines are similar by the n-grams of short lines or by those of long ones."""
    grams = lambda s, n: {s[i : i + n] for i in range(max(len(s) - n + 1, 1))}
    short, long = max(len(a), len(b)) <= 110, min(len(a), len(b)) >= 80
    return (short and jaccard(grams(a, 3), grams(b, 3)) >= 0.8) or (long and jaccard(grams(a, 8), grams(b, 8)) >= 0.8)


def test_sets_of_many_lines_are_found_together():
    counts = np.array([0, 3, 0, 1, 4, 0])
    hashes = np.array([7, 2, 7, 7, 9, 7, 9, 1], np.uint32)
    expected = [np.array(x, np.uint32).tobytes() for x in ([], [2, 7], [], [7], [1, 7, 9], [])]
    assert features.packed_sets(hashes, counts) == expected


def test_only_buckets_with_several_nodes_are_kept(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "PART", 2)
    rows = [(1, ([10, 20],)), (2, ([10, 30],)), (3, ([10, 20],)), (4, ([-5, 40],)), (5, None)]
    found = similar_sets.shared_buckets(spark.createDataFrame(rows, "node long, sketch struct<bands: array<long>>"))
    assert sorted(map(tuple, found.collect())) == [(1, 10, 3), (1, 20, 2), (2, 10, 3), (3, 10, 3), (3, 20, 2)]


def test_connected_rows_are_not_compared_again():
    frame = pd.DataFrame({"bucket": [1] * 6 + [2] * 3, "i": 0, "j": 0, "side": 0})
    root, seen = np.arange(9), []
    for a, b in similar_sets.pairs_within(frame, ["bucket", "i", "j"], root):
        seen += zip(a.tolist(), b.tolist())
        root[:6] = 0
    # All of the first group are connected after the first slice, none of the second.
    assert sorted(seen) == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (6, 7), (6, 8), (7, 8)]
    a, b = np.array([[0, 1 << 63, 0x0102]], np.uint64), np.array([[0, 0, 0x0201]], np.uint64)
    assert similar_sets.different_bytes(a, b).tolist() == [[0, 1, 2]]


def test_pruning_spares_pairs_at_the_threshold():
    """A pair at the threshold has 0.8 n equal values on average; the limit lies well below."""
    assert similar_sets.least_matches(16, 0.8, 0.001) <= 9
    assert similar_sets.least_matches(100, 0.8, 0.001) <= 70
    assert similar_sets.least_matches(100, 0.8, 0.001) > 50
