"""Find all pairs of similar sets without writing out pairs.

Sets are known by a 64-bit ``node``. Nodes that share a MinHash band meet in a
bucket; pairs inside it that are unlikely to be similar are dropped early, and
the rest only decide which nodes belong to one neighbourhood. Within each
neighbourhood every pair is then measured exactly. Buckets and neighbourhoods
of any size are cut into blocks, so that one task holds two blocks at most,
and a task returns rows per node, never per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm import features
from caseflow.operators.graphs import connected_components, cut_lineage

#: Nodes of one group that meet in a task at once are about twice this many.
BLOCK = 400
#: Cells of the dense table in which the shingles of two blocks are compared.
CELLS = 1 << 22
#: Groups of up to this many members are compared together, larger ones by a dense table.
FEW = 16
#: MinHash values compared before the next decision about a pair, a multiple of 8.
STEP = 16
#: Pairs that are compared together are about this many.
SLICE = 1 << 15
#: Nodes whose bands are looked through in one task are about this many.
PART = 1 << 16


@lru_cache(None)
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among those compared with which a pair may still reach the threshold.

    With a uniform prior on the similarity, m equal values of n give a
    Beta(m + 1, n - m + 1) posterior; below the result, its mass at or above
    the threshold is under the tolerance.
    """
    mass = 0.0
    for m in range(compared + 1):
        mass += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if mass >= tolerance:
            return m
    return compared


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position in the component of each of n positions, given edges a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    while not np.array_equal(root, root[root]):
        root = root[root]
    return root


def in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Deal the members of each ``key`` out to pairs of blocks ``(i, j)``, i <= j, so that any two members meet in exactly one.

    Expects the column ``size``, the number of members of the key. ``side`` is
    the member's own block. Rows come sorted by key, i and j.
    """
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = members.withColumn("side", F.pmod(F.hash("node"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")}).drop("other", "size")
    return dealt.repartition(key, "i", "j").sortWithinPartitions(key, "i", "j")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Join Arrow batches of sorted rows so that no group is cut between two frames."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        same = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        if not same.all():
            cut = len(batch) - int(same[::-1].argmin())
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held, batch = [], batch.iloc[cut:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def pairs_within(frame: pd.DataFrame, keys: list[str], root: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs that a group has to compare, in slices by their distance.

    Expects the rows sorted by keys. Pairs with the same ``root`` are left out; the caller may update it between slices.
    """
    new = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
    # The last place, in no group, stands for all beyond the end.
    group, first = np.append(np.cumsum(new) - 1, -1), np.flatnonzero(new)
    across = (frame["i"] != frame["j"]).to_numpy()
    side = frame["side"].to_numpy()
    a, d, n = np.arange(len(frame)), 1, len(frame)
    while True:
        a = a[a + d < n]
        a = a[group[a] == group[a + d]]
        if not len(a):
            return
        upto = min(2 * d, d + SLICE // len(a) + 1)
        x = np.tile(a, upto - d)
        y = np.minimum(x + np.repeat(np.arange(d, upto), len(a)), n)
        inside = group[x] == group[y]
        x, y = x[inside], y[inside]
        wanted = (root[x] != root[y]) & (~across[x] | (side[x] != side[y]))
        yield x[wanted], y[wanted]
        # A group that is connected already has no more pairs to compare.
        loose = np.zeros(len(first), bool)
        loose[group[:n][root != root[first[group[:n]]]]] = True
        a, d = a[loose[group[a]]], upto


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``(node, bucket, size)`` for every band that a node of ``sketches(node, sketch)`` has in common with others.

    size is the number of nodes in the bucket. Most buckets hold one node, so their rows are dropped where they are
    grouped. Bands travel there packed, many to a row.
    """
    banded = sketches.select("node", "sketch.bands").where("node is not null and bands is not null")
    parts = banded.count() // PART + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands")
            bucket = bands.flatten().to_numpy()
            node = np.repeat(batch.column("node").to_numpy(), bands.value_lengths().to_numpy())
            part = (features.mix(bucket.view(np.uint64)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            filled, size = np.unique(part, return_counts=True)
            data = np.stack([bucket, node], axis=1)[order].tobytes()
            end = np.cumsum(size) * 16
            pairs = [data[i:j] for i, j in zip((end - size * 16).tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(pairs, pa.binary())], ["part", "pairs"])

    def meet(rows: pa.Table) -> pa.Table:
        bucket, node = np.frombuffer(b"".join(rows["pairs"].to_pylist()), np.int64).reshape(-1, 2).T
        order = np.argsort(bucket)
        bucket = bucket[order]
        first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        size = np.diff(first, append=len(bucket))
        size = np.repeat(size, size)
        many = size > 1
        return pa.table({"node": node[order[many]], "bucket": bucket[many], "size": size[many]})

    return banded.mapInArrow(deal, "part int, pairs binary").groupBy("part").applyInArrow(meet, "node long, bucket long, size long")


def different_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of their eight bytes each two 64-bit words differ."""
    low, apart = np.uint64(0x7F7F7F7F7F7F7F7F), a ^ b
    # The highest bit of a byte gets set where any of its bits is.
    return np.bitwise_count((((apart & low) + low) | apart) & ~low)


def neighbourhoods(sketches: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Label nodes of ``sketches(node, sketch)`` that may have a similar partner: ``(node, root)``.

    A sketch is a struct of ``signature``, in bytes or integers, and ``bands``.

    Any two nodes of a bucket whose signatures leave a chance above the
    tolerance of reaching the threshold get the same root. A signature is one
    byte for each MinHash value; different values that share it, one in 256,
    only keep a pair in longer.
    """
    # Hashing the shorter side spares sorting it.
    met = sketches.select("node", "sketch.signature").join(shared_buckets(sketches).hint("shuffle_hash"), "node")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 0

        def frames() -> Iterator[pd.DataFrame]:
            nonlocal width
            for batch in batches:
                if batch.num_rows:
                    signature = batch.column("signature")
                    data = b"".join(signature.to_pylist()) if pa.types.is_binary(signature.type) else signature.flatten().to_numpy()
                    values = np.frombuffer(data, np.uint8).reshape(batch.num_rows, -1)
                    width = values.shape[1]
                    # Filled up by zeros, which never differ, signatures are compared eight values at a time.
                    words = np.pad(values, ((0, 0), (0, -width % 8))).view(np.uint64)
                    rest = batch.select(["node", "bucket", "side", "i", "j"]).to_pandas()
                    yield pd.concat([rest, pd.DataFrame(words, rest.index)], axis=1)

        for frame in whole_groups(frames(), ["bucket", "i", "j"]):
            words = np.ascontiguousarray(frame[range(-(-width // 8))].to_numpy().T)
            found, root = [np.zeros((2, 0), np.int64)], np.arange(len(frame))
            for a, b in pairs_within(frame, ["bucket", "i", "j"], root):
                apart = np.zeros(len(a), np.int64)
                for k in range(0, width, STEP):
                    upto = min(k + STEP, width)
                    for word in words[k // 8 : (k + STEP) // 8]:
                        apart += different_bytes(word[a], word[b])
                    stay = upto - apart >= least_matches(upto, threshold, tolerance)
                    a, b, apart = a[stay], b[stay], apart[stay]
                found.append(np.stack([a, b]))
                if len(a):
                    root[:] = local_roots(len(frame), *np.concatenate(found, axis=1))
            node = frame["node"].to_numpy()
            tied = root != np.arange(len(frame))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

    return connected_components(in_blocks(met, "bucket").mapInArrow(links, "a long, b long").distinct())


def measure(sets: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets of each neighbourhood exactly.

    ``sets(node, root, size, items, copies)`` holds one row per node; size is
    the number of nodes of its root, items the set as sorted 32-bit hashes. Returns ``(node, a, b, links)``, some rows per
    node: links is the summed copies of partners at or above the threshold met
    in one task, and a-b an edge towards the smallest of them.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["root", "i", "j"]):
            many = frame["items"].groupby([frame["root"], frame["i"], frame["j"]]).transform("size") > FEW
            yield _linked(frame[~many], *_few_pairs(frame[~many], threshold))
            for _, group in frame[many].groupby(["root", "i", "j"], sort=False):
                yield _linked(group, *_many_pairs(group, threshold))

    return in_blocks(sets, "root").mapInPandas(compare, "node long, a long, b long, links long")


def _linked(frame: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Rows of ``measure`` from the positions of similar pairs, each given once."""
    node, copies = frame["node"].to_numpy(), frame["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(frame)) + np.bincount(b, copies[a], len(frame))
    root, linked = local_roots(len(frame), a, b), links > 0
    return pd.DataFrame({"node": node, "a": node, "b": node[root], "links": links.astype(np.int64)})[linked]


def _few_pairs(frame: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of many small groups at once: equal elements of a group are counted for each pair that has them.

    Between two blocks, only pairs across count.
    """
    items = [np.frombuffer(x, np.uint32) for x in frame["items"]]
    size = np.array([len(x) for x in items], np.int64)
    if not size.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    group = frame.groupby(["root", "i", "j"], sort=False).ngroup().to_numpy().astype(np.uint64)
    which = np.repeat(np.arange(len(items)), size)
    element = (group[which] << np.uint64(32)) | np.concatenate(items)
    order = np.argsort(element, kind="stable")
    element, which = element[order], which[order]
    found, at = [np.zeros(0, np.int64)], np.arange(len(element))
    for d in range(1, FEW):
        at = at[at + d < len(element)]
        at = at[element[at] == element[at + d]]
        found.append(which[at] * len(items) + which[at + d])
    pair, shared = np.unique(np.concatenate(found), return_counts=True)
    a, b = np.divmod(pair, len(items))
    side, within = frame["side"].to_numpy(), (frame["i"] == frame["j"]).to_numpy()
    similar = (shared >= threshold * (size[a] + size[b] - shared) - 1e-6) & (within[a] | (side[a] != side[b]))
    return a[similar], b[similar]


def _many_pairs(group: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of one group; between two blocks, only those across."""
    items = [np.frombuffer(x, np.uint32) for x in group["items"]]
    size = np.array([len(x) for x in items])
    shared = shared_counts(items)
    similar = np.triu(shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6, 1)
    if group["i"].iloc[0] != group["j"].iloc[0]:
        side = group["side"].to_numpy()
        similar &= side[:, None] != side[None, :]
    return np.nonzero(similar)


def shared_counts(items: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, from a dense table of sets by elements, filled slice by slice."""
    n = len(items)
    which = np.repeat(np.arange(n), [len(x) for x in items])
    _, column = np.unique(np.concatenate(items), return_inverse=True)
    often = np.bincount(column, minlength=1)[column] > 1
    which, column = which[often], column[often]
    shared = np.zeros((n, n), np.float32)
    if len(column):
        _, column = np.unique(column, return_inverse=True)
        order = np.argsort(column, kind="stable")
        which, column = which[order], column[order]
        width = max(CELLS // n, 1)
        for first in range(0, int(column[-1]) + 1, width):
            lo, hi = np.searchsorted(column, (first, first + width))
            table = np.zeros((n, min(width, int(column[-1]) + 1 - first)), np.float32)
            table[which[lo:hi], column[lo:hi] - first] = 1
            shared += table @ table.T
    return shared


def similar_links(
    sketches: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    threshold: float,
    tolerance: float,
) -> DataFrame:
    """Rows of :func:`measure` that connect all sets with a similarity of at least ``threshold``.

    ``sketches(node, sketch)`` has one row per node and is read more than once;
    ``sets_of(near)`` adds ``items`` and ``copies`` to rows ``(node, root, size)``.
    """
    near = neighbourhoods(sketches, threshold, tolerance)
    # Neighbourhoods are counted before their sets are there, which are much larger.
    near = cut_lineage(near.join(near.groupBy("root").agg(F.count("*").alias("size")), "root"))
    return measure(sets_of(near), threshold)


def similar_groups(
    sketches: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    threshold: float,
    tolerance: float,
) -> DataFrame:
    """Groups of sets connected by :func:`similar_links`.

    Returns ``(node, root, links)`` for nodes with a partner; links counts
    partners with their copies.
    """
    edges = cut_lineage(similar_links(sketches, sets_of, threshold, tolerance))
    links = edges.groupBy("node").agg(F.sum("links").alias("links"))
    return connected_components(edges.select("a", "b")).join(links, "node")
