"""Join texts whose sets of word 5-grams overlap by at least a Jaccard threshold.

Texts that share a MinHash band become candidates. Their signatures are
compared a few values at a time, and a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance.
What is left is measured exactly on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import features
from caseflow.llm.bloom import join_few
from caseflow.operators.graphs import cut_lineage
from caseflow.llm.similar_sets import similar_groups
from caseflow.sources.tables import read_table

THRESHOLD = 0.8
#: A pair may be dropped once its chance to reach the threshold is below this.
TOLERANCE = 0.001
#: At the threshold, twenty bands of five values miss one pair in two thousand.
BANDS, ROWS = 20, 5

_has_words = "[0-9A-Za-z]|[^\\x00-\\x7F" + "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in features.SIGNS) + "]"


def text_key(text: Column) -> Column:
    """A 64-bit key of the whole text; null where it has no word."""
    return F.when(text.rlike(_has_words), F.xxhash64(text))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for i, j, encoded in features.chunks(batch["text"].tolist()):
            hashes, counts = features.word_shingles(encoded)
            signatures = features.minhash(hashes, counts, BANDS * ROWS)
            keys = features.band_keys(signatures, BANDS, ROWS)
            low = signatures.astype(np.uint8)
            yield pd.DataFrame({"node": nodes[i:j], "signature": [x.tobytes() for x in low], "bands": list(keys)})


def _items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i, j, encoded in features.chunks(batch["text"].tolist()):
            hashes, counts = features.word_shingles(encoded)
            parts = np.split((hashes >> np.uint64(32)).astype(np.uint32), np.cumsum(counts)[:-1])
            rows = batch[["node", "root", "size"]].iloc[i:j]
            yield rows.assign(items=[np.unique(x).tobytes() for x in parts])


def _groups(keyed: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """``(node, stays, links)`` for every node of ``keyed(doc_id, text, node)``.

    stays is the doc_id and node of the row that stands for the group, links
    the number of other rows at or above the threshold.
    """
    texts = keyed.where("node is not null").select("node", "text")
    sketches = texts.mapInPandas(_sketch, "node long, signature binary, bands array<long>").groupBy("node").agg(F.first(F.struct("signature", "bands")).alias("sketch"))

    def sets_of(near: DataFrame) -> DataFrame:
        found = join_few(texts, near, "node").mapInPandas(_items, "node long, root long, size long, items binary")
        return found.groupBy("node", "root", "size").agg(F.first("items").alias("items"), F.count("*").alias("copies"))

    similar = similar_groups(cut_lineage(sketches), sets_of, threshold, tolerance)
    nodes = keyed.where("node is not null").groupBy("node").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    nodes = nodes.join(similar, "node", "left").withColumn("root", F.coalesce("root", "node"))
    stays = nodes.groupBy("root").agg(F.max(F.struct("doc_id", "node")).alias("stays"))
    return nodes.join(stays, "root").select("node", "stays", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """For each row of ``docs(doc_id, text)``, its group of similar texts.

    Returns ``(doc_id, group_id, links)``: group_id is the largest doc_id among
    the texts connected to this one, links the number of other rows whose
    similarity to it is at least ``threshold``, equal texts included. Rows
    without a word (null, empty, punctuation) are alone in their group.
    Equal texts are compared once. Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("node"))
    found = keyed.select("doc_id", "node").join(_groups(keyed, threshold, tolerance), "node", "left")
    group = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id"))
    return found.select("doc_id", group.alias("group_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def drop_near_copies(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with one row of each group of ``near_copies``, the one with the largest doc_id.

    All columns stay. A null doc_id counts as the smallest. Rows without a
    word stay, and so do rows that repeat both id and text of one that stays.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("node"))
    found = keyed.select("doc_id", "node").join(_groups(keyed, threshold, tolerance), "node")
    extra = found.where("not (doc_id <=> stays.doc_id and node = stays.node)").select(F.col("doc_id").alias("extra_id"), F.col("node").alias("extra_node")).distinct()
    # As one struct, the document's own columns cannot clash with those of the join.
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_key(F.col("text")).alias("node"))
    same = (F.col("node") == F.col("extra_node")) & F.col("row.doc_id").eqNullSafe(F.col("extra_id"))
    return rows.join(extra, same, "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents, with each one's number of similar documents."""
    return near_copies(read_table(spark, tables_dir, "documents"))
