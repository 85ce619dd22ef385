"""Divergence of sources against exact arithmetic on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from caseflow.llm import source_divergence


def plain(docs):
    counts, having = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[A-Za-z\x80-\U0010ffff]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in terms]
        counts[lang or ""][source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in having[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        usual, share = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for source in sources:
            pairs = [(-sum((share[source][t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, q in share.items() if o != source]
            above = [t for t in kept if sources[source][t] and share[source][t] > usual[t]]
            terms = [(-((share[source][t] - usual[t]) ** 2 // usual[t]), t.encode(), t) for t in above]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(rows, 1)]
    return sorted(out)


def test_divergences_are_exact(spark):
    rng = random.Random(2)
    terms = ["".join(rng.choices("aBcdÉß語", k=rng.randint(1, 4))) for _ in range(900)]
    docs = [(" ".join(rng.choices(terms[: rng.choice((20, 900))], k=rng.randint(1, 400))), rng.choice("xy"), rng.choice(["s", "t", "é", None])) for _ in range(60)]
    docs += [(None, "x", "silent"), ("12 !", "lone", None), ("one two", None, "a"), ("one-two", None, "b"), ("ONE", None, "b"), docs[0], docs[0]]
    found = source_divergence.source_divergences(spark.createDataFrame(docs, "text string, lang string, source string").repartition(4))
    assert sorted(map(tuple, found.collect())) == plain(docs)


def test_empty_table_and_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([("a b", "x", "s", 1), ("a", "x", "t", 2), ("a", "x", "t", 3)], "text string, lang string, source string, term int")
    assert source_divergence.source_divergences(docs.limit(0)).count() == 0
    assert sorted(map(tuple, source_divergence.source_divergences(docs).collect())) == plain([r[:3] for r in docs.collect()])


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 5)
    assert sum(source_divergence._pieces("One, twenty-three ÄB four".encode()), []) == "one twenty three Äb four".encode().split()


def test_shares_stay_exact_for_large_counts():
    counts, total = np.array([3, 10**14 + 7, 8 * 10**15]), np.int64(8 * 10**15 + 1)
    assert source_divergence.shares(counts, total).tolist() == [1 + 10**9 * int(c) // int(total) for c in counts]
