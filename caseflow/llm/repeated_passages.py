"""Cut passages that an earlier document already has, by distributed prefix doubling.

The rank of a string names it: equal strings have equal ranks. As in the
construction of a suffix array, the rank of a longer string is the pair of the ranks of two
shorter ones at an offset, and offsets grow from 1 byte up to the 50 that make a passage.
Up to 16 bytes, pairs are formed within a text. From there on, at 16, 32 and 50
bytes, Spark groups positions by rank and drops those whose string is in one
document alone, as no longer string from there on can repeat either.

Not every position takes part. Of the 16-byte strings in a passage, the one with the smallest rank
is its anchor. Equal passages have equal anchors, so it is enough to follow anchors,
about one in twenty positions. The passages that share an anchor form a run; where a whole run
repeats, it is settled at once, and only runs that differ in part are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm import bloom
from caseflow.llm.work_tables import WorkTables
from caseflow.llm.features import mix, ramp, span_hashes
from caseflow.sources.tables import read_table

#: Bytes of a passage, and of the strings that are ranked on the way there.
PASSAGE, ANCHOR, DOUBLE = 50, 16, 32
#: A passage holds the 32 bytes that end with its anchor if the anchor begins so far in, else the 32 that begin with it.
MIDDLE = (PASSAGE - ANCHOR) // 2
#: Positions that are ranked together, which bounds the arrays in memory however long a text is.
CHUNK_BYTES = 1 << 20
#: Rows of one Arrow batch that a task hands on.
BATCH_ROWS = 1 << 16
#: Odd factors of the pairs at offsets 1, 2, 4, 8, 16 and 18.
_FACTORS = dict(zip((1, 2, 4, 8, ANCHOR, PASSAGE - DOUBLE), np.random.default_rng(50).integers(1 << 62, size=6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)))


def _pairs(ranks: np.ndarray, offset: int) -> np.ndarray:
    """The rank of each position paired with the one at an offset from it."""
    return ranks[:-offset] * _FACTORS[offset] + ranks[offset:]


def _anchor_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of the 16 bytes from every position on."""
    ranks = data.astype(np.uint64) + np.uint64(1)
    for offset in (1, 2, 4, 8):
        ranks = _pairs(ranks, offset)
    return mix(ranks)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    least, have = values, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


@dataclass
class _Runs:
    """Runs of passages with a common anchor; places are positions in ``data``."""

    data: np.ndarray
    ranks: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    place: np.ndarray


def _runs(texts: pa.Array) -> Iterator[_Runs]:
    """All passages of the texts, a bounded number of bytes at a time. A run that a cut parts becomes two."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for at in range(int(bounds[0]), int(bounds[-1]) - PASSAGE + 1, CHUNK_BYTES):
        data = whole[at : min(at + CHUNK_BYTES + PASSAGE - 1, int(bounds[-1]))]
        ranks = _anchor_ranks(data)
        # The upper half of the rank decides, and of equal ones the first position.
        keyed = ranks & np.uint64(0xFFFFFFFF00000000) | np.arange(len(ranks), dtype=np.uint64)
        anchor = (_sliding_min(keyed, PASSAGE - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # A passage cannot begin in the last 49 bytes of a text.
        ends = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, at + len(data), "right")] - at
        cut = np.zeros(len(anchor) + 1, np.int64)
        np.add.at(cut, np.clip(ends - PASSAGE + 1, 0, len(anchor)), 1)
        np.add.at(cut, np.clip(ends, 0, len(anchor)), -1)
        anchor[np.cumsum(cut[:-1]) > 0] = -1
        begin = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(begin[1:], len(anchor)) - 1
        real = anchor[begin] >= 0
        begin, last = begin[real], last[real]
        text = np.searchsorted(bounds, begin + at, "right") - 1
        yield _Runs(data, ranks, text, begin, last, anchor[begin], begin + at - bounds[text])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in _runs(batch.column("text")):
            columns = [pa.array(runs.ranks[runs.anchor].view(np.int64)), batch.column("doc_id").take(pa.array(runs.text))]
            yield from pa.table(columns, names=["rank", "doc_id"]).to_batches(BATCH_ROWS)


def _marked_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in _runs(batch.column("text")):
            double = _pairs(runs.ranks, ANCHOR)
            text = pa.array(runs.text)
            columns = {
                "rank": runs.ranks[runs.anchor].view(np.int64),
                "run": span_hashes(runs.data, runs.begin, runs.last + PASSAGE).view(np.int64),
                "doc_id": batch.column("doc_id").take(text),
                "copy": batch.column("copy").take(text),
                "place": runs.place,
                "last": (runs.last - runs.begin).astype(np.int32),
                "anchor": (runs.anchor - runs.begin).astype(np.int32),
                # Where the text has no such 32 bytes, no passage asks for them.
                "before": double[np.clip(runs.anchor - ANCHOR, 0, len(double) - 1)].view(np.int64),
                "after": double[np.clip(runs.anchor, 0, len(double) - 1)].view(np.int64),
            }
            yield from pa.table(columns).to_batches(BATCH_ROWS)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of opened runs, each with its rank and that of its anchor."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        lists = batch.column("runs")
        opened = {f.name: lists.flatten().field(f.name).to_numpy(zero_copy_only=False) for f in lists.type.value_type}
        owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
        for i in range(0, len(owner), BATCH_ROWS // 32):
            run = {k: v[i : i + BATCH_ROWS // 32] for k, v in opened.items()}
            text = owner[i : i + BATCH_ROWS // 32]
            size = run["last"] + PASSAGE
            taken = data[np.repeat(bounds[text] + run["place"], size) + ramp(size)]
            ranks = mix(_pairs(_pairs(_anchor_ranks(taken), ANCHOR), PASSAGE - DOUBLE))
            row, offset = np.repeat(np.arange(len(size)), run["last"] + 1), ramp(run["last"] + 1)
            asked = np.where(run["anchor"][row] - offset >= MIDDLE, run["before"][row], run["after"][row])
            row, offset = row[asked], offset[asked]
            columns = {
                "rank": run["rank"][row],
                "passage": ranks[(np.cumsum(size) - size)[row] + offset].view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(text[row])),
                "copy": batch.column("copy").take(pa.array(text[row])),
                "begin": run["place"][row] + offset,
            }
            yield from pa.table(columns).to_batches(BATCH_ROWS)


def _in_several(rows: DataFrame, *rank: str) -> DataFrame:
    """Ranks found in more than one document, with the first of these."""
    return rows.groupBy(*rank).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("other")).where("first < other").drop("other")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans of ``texts(doc_id, copy, text)`` that a document with a smaller doc_id has too.

    Returns ``(doc_id, copy, begins, ends)``, a row for each text that has any; its spans may overlap.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    work = WorkTables(texts.sparkSession, "repeated-passages")
    ranked = texts.select("doc_id", "text").mapInArrow(_anchors, f"rank long, doc_id {kind}")
    common = work.store(_in_several(ranked, "rank").select("rank"), "anchors")
    columns = f"rank long, run long, doc_id {kind}, copy int, place long, last int, anchor int, before long, after long"
    runs = work.store(bloom.join_few(texts.mapInArrow(_marked_runs, columns), common, "rank"), "runs")

    # Equal runs repeat as a whole in all documents but the first, which then stands for them.
    alike = runs.groupBy("rank", "run").agg(F.min("doc_id").alias("first"), F.min("before").alias("before"), F.min("after").alias("after"))
    alike = work.store(alike, "alike")
    doubles = alike.select(F.col("first").alias("doc_id"), F.explode(F.array("before", "after")).alias("double"))
    doubles = work.store(_in_several(doubles, "double").select("double"), "doubles")
    slots = bloom.slots_for(doubles.count())
    filled = bloom.bitmaps(bloom.key_slots(doubles, "double", slots))
    for side in ("before", "after"):
        alike = bloom.test(alike, side, filled, slots, f"{side}_repeats").drop(side)
    judged = runs.drop("before", "after").join(alike, ["rank", "run"]).withColumn("whole", F.col("doc_id") > F.col("first"))
    judged = work.store(judged.where("whole or before_repeats or after_repeats").drop("run", "first"), "judged")
    work.drop("anchors", "runs", "alike", "doubles")

    run = F.struct("rank", "place", "last", "anchor", F.col("before_repeats").alias("before"), F.col("after_repeats").alias("after"))
    opened = judged.where("not whole").groupBy("doc_id", "copy").agg(F.collect_list(run).alias("runs"))
    passages = texts.join(opened, ["doc_id", "copy"]).mapInArrow(_passages, f"rank long, passage long, doc_id {kind}, copy int, begin long")
    passages = work.store(passages, "passages")
    # The anchor's rank beside that of the passage makes a name of 128 bits.
    again = work.store(_in_several(passages, "rank", "passage").withColumnRenamed("rank", "of"), "again")
    parts = bloom.join_few(passages, again, "passage").where("rank = of and doc_id > first").select("doc_id", "copy", "begin", (F.col("begin") + PASSAGE).alias("end"))
    wholes = judged.where("whole").select("doc_id", "copy", F.col("place").alias("begin"), (F.col("place") + F.col("last") + PASSAGE).alias("end"))
    spans = wholes.union(parts).groupBy("doc_id", "copy").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    spans = work.store(spans, "spans")
    work.drop("judged", "passages", "again")
    return spans


_SPAN = T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])


@F.pandas_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(_SPAN))]))
def _without(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    kept, removed = [], []
    for data, begin, end in zip(text, begins, ends):
        if begin is None or not len(begin):
            kept.append(data)
            removed.append([])
            continue
        order = np.argsort(begin, kind="stable")
        begin, reach = begin[order], np.maximum.accumulate(end[order])
        # Spans that touch or overlap are one.
        new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
        first, stop = begin[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist()
        kept.append(b"".join(data[a:b] for a, b in zip([0, *stop], [*first, len(data)])))
        removed.append([{"begin": a, "end": b} for a, b in zip(first, stop)])
    return pd.DataFrame({"kept": kept, "removed": removed})


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``kept``, the text in UTF-8 without each byte of a
    50-byte string that a document with a smaller doc_id also has, and ``removed``,
    the spans taken out, in order and apart from each other.

    Strings are judged on the texts as given and never cross documents. A null
    text counts as empty. Rows with the same doc_id take nothing from each
    other, and rows without one neither lose bytes nor take them from others.
    Other columns stay, save those of the added names.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(*(c for c in docs.columns if c not in ("kept", "removed"))).alias("row"))
    docs = docs.withColumn("copy", F.hash("text"))
    spans = repeated_spans(docs.where("doc_id is not null").select("doc_id", "copy", "text"))
    joined = docs.join(spans.hint("shuffle_hash"), ["doc_id", "copy"], "left")
    return joined.select("row", _without(F.col("text").cast("binary"), "begins", "ends").alias("cut")).select("row.*", "cut.*")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without the passages of earlier ones."""
    cut = cut_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
