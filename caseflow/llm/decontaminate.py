"""Find passages of test items in training texts, edited copies included.

Short runs of words that should be rare, going by how often each word occurs
in the corpus, lead from a text to the items it may contain. A Smith-Waterman
alignment of the words around them then measures how much of the item is
there. The corpus is only read, never shuffled; the items travel to it in
slices of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import features
from caseflow.operators.graphs import cut_lineage
from caseflow.sources.tables import read_table

#: Words of a seed.
SEED_WORDS = 3
#: A seed is rare if a million random words should hold fewer than this many of it.
RARE_PER_MILLION = 0.001
#: An alignment gains 1 for an equal word and loses this for one changed, added or left out.
EDIT_COST = 0.5
#: Share of an item's length that the alignment must score, unless it is a passage.
THRESHOLD = 0.5
#: An alignment that scores this many words is a passage of the item, however long the item is.
PASSAGE = 15
#: Items are broadcast in slices of about this many characters.
SLICE_CHARS = 20_000_000

_FILTER_BITS = 20
LEAKS = "array<struct<item_id:long,score:double,begin:int,end:int>>"


@dataclass(frozen=True)
class Items:
    """A slice of test items: their words as hashes, and sorted seeds with the item each leads to."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    filter: np.ndarray


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score, and the position in text just after it."""
    ramp = np.arange(len(text) + 1) * EDIT_COST
    row = np.zeros(len(text) + 1)
    best, end = 0.0, 0
    for word in item:
        moved = np.maximum(row - EDIT_COST, 0)
        moved[1:] = np.maximum(moved[1:], row[:-1] + np.where(text == word, 1.0, -EDIT_COST))
        # Words left out to the left of a cell: the best earlier cell, less the cost of the way.
        row = np.maximum.accumulate(moved + ramp) - ramp
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def matches(encoded: list[bytes], items: Items) -> list[list[tuple[int, float, int, int]]]:
    """Per text, the items found: (item_id, score, first word, word after the last)."""
    found = features.words(encoded)
    hashes, at, owner = features.windows(found, SEED_WORDS)
    maybe = np.flatnonzero(items.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
    low, high = (np.searchsorted(items.seeds, hashes[maybe], side) for side in ("left", "right"))
    times = high - low
    which = items.owners[np.repeat(low, times) + features.ramp(times)]
    hits = pd.DataFrame({"text": np.repeat(owner[maybe], times), "item": which, "at": np.repeat(at[maybe], times)})
    out: list[list[tuple[int, float, int, int]]] = [[] for _ in encoded]
    for (text, item), group in hits.groupby(["text", "item"]):
        words = items.words[item]
        places = group["at"].to_numpy()
        best = (0.0, 0, 0)
        for part in np.split(places, np.flatnonzero(np.diff(places) > 2 * len(words)) + 1):
            begin = max(part[0] - 2 * len(words), found.first[text])
            region = found.hashes[begin : min(part[-1] + 2 * len(words), found.last[text])]
            score, end = align(words, region)
            if score > best[0]:
                _, back = align(words[::-1], region[:end][::-1])
                best = (score, begin + end - back, begin + end)
        if best[0] >= min(THRESHOLD * len(words), PASSAGE):
            first = found.first[text]
            out[text].append((items.ids[item], best[0] / len(words), int(best[1] - first), int(best[2] - first)))
    return out


def _prepare(docs: DataFrame, bench: pd.DataFrame) -> Items:
    """Seeds of the items, chosen by how often their words occur in all of ``docs``."""
    found = features.words([t.lower().encode("utf-8", "replace") for t in bench["text"]])
    words = [found.hashes[i:j] for i, j in zip(found.first, found.last)]
    known = docs.sparkSession.sparkContext.broadcast(np.unique(found.hashes))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = known.value
        seen, total = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for _, _, encoded in features.chunks(batch["text"].tolist()):
                hashes = features.words(encoded).hashes
                place = np.searchsorted(vocabulary, hashes)
                place[vocabulary[np.minimum(place, len(vocabulary) - 1)] != hashes] = len(vocabulary)
                seen += np.bincount(place, minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"word": used, "n": seen[used]})

    counts = np.ones(len(known.value) + 1)
    for row in docs.select("text").mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["word"]] += row["n"]
    chance = np.log(counts / counts.sum())[np.searchsorted(known.value, found.hashes)]
    seeds, owners = [], []
    for k, (i, j) in enumerate(zip(found.first, found.last)):
        n = min(SEED_WORDS, j - i)
        if n == SEED_WORDS:
            together = sum(chance[i + d : j - n + 1 + d] for d in range(n))
            # The rarer half always counts, so that an item of common words can be found too.
            rare = together <= max(math.log(RARE_PER_MILLION / 1e6), np.median(together))
            # So does the rarest of any few in a row, so that every passage has one, edited or not.
            if len(together) > PASSAGE // 2:
                rare[np.lib.stride_tricks.sliding_window_view(together, PASSAGE // 2).argmin(axis=1) + np.arange(len(together) - PASSAGE // 2 + 1)] = True
            hashes, at, _ = features.windows(features.Words(found.hashes[i:j], np.array([0]), np.array([j - i])), n)
            seeds.append(np.unique(hashes[rare[at]]))
            owners.append(np.full(len(seeds[-1]), k))
    flat, owner = np.concatenate([np.zeros(0, np.uint64), *seeds]), np.concatenate([np.zeros(0, np.int64), *owners])
    order = np.argsort(flat, kind="stable")
    marked = np.zeros(1 << _FILTER_BITS, bool)
    marked[flat >> np.uint64(64 - _FILTER_BITS)] = True
    return Items(bench["item_id"].tolist(), words, flat[order], owner[order], marked)


def _finder(items: Broadcast) -> Callable[[str], Column]:
    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        found = [m for _, _, encoded in features.chunks(texts.tolist()) for m in matches(encoded, items.value)]
        return pd.Series([[dict(zip(("item_id", "score", "begin", "end"), m)) for m in one] for one in found], dtype=object)

    return find


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks`` to ``docs``, which has a column ``text``: the items of ``benchmark(item_id, text)`` found in it.

    Each leak has the item_id, the alignment's score as a share of the item's
    words (from THRESHOLD to 1, or less for a passage of a long item), and the words [begin, end) of the text that it
    covers. An item in a text several times is reported once, at its best
    place. Items of fewer than three words, and null texts and ids on either
    side, match nothing. An existing column ``leaks`` is replaced.
    """
    session = docs.sparkSession
    benchmark = cut_lineage(benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text"))
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = chars // SLICE_CHARS + 1
    leaks = []
    for k in range(slices):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).orderBy("item_id").toPandas()
        if part.empty:
            continue
        leaks.append(_finder(session.sparkContext.broadcast(_prepare(docs, part)))("text"))
    empty = F.array().cast(LEAKS)
    return docs.drop("leaks").withColumn("leaks", F.concat(*leaks, empty) if leaks else empty)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain test items, one row per document and item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
