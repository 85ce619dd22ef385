"""Compress vectors to one byte a part, with codebooks learned by Lloyd's rounds over cover trees.

Each task puts the vectors of a block into cover trees, one for each part: a node covers all
points within its radius, and radii halve from level to level. Points lie in tree order,
so that the sum of a whole subtree is a difference of two cumulative sums. If a node's centre is
so much nearer to one entry of the codebook that no covered point can be nearer to another,
the subtree is assigned as a whole. Only the other nodes descend, down to exact distances.

Trees are built once and stored; a round reads them and brings only sums to the
codebook, whose size is fixed.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.graphs import stored
from caseflow.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are counted in steps of 1/256.
STEPS = 256
#: Larger components (in steps) would make squared distances leave 64 bits.
MOST_STEPS = 1 << 26
#: Vectors of one set of trees.
BLOCK = 8192
#: Distances that are in memory together.
CELLS = 1 << 20
#: Up to so many labels, their sums are sent to every task instead of shuffling the vectors.
BROADCAST_LABELS = 100_000


def _gaps(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres) ** 2).sum(axis=1)


def cover_trees(points: np.ndarray) -> dict[str, np.ndarray]:
    """A tree for each part of ``points(vector, part, component)``.

    Returns ``order``, the points in tree order as numbers of vector and part,
    ``points`` in that order, and for all levels together the nodes: the place of the ``centre``, the
    first place ``low`` and the end ``high`` of what they cover, the squared
    ``reach`` of their farthest point, and ``level``.
    """
    vectors, parts, width = points.shape
    flat = points.transpose(1, 0, 2).reshape(-1, width)
    # At the top, each part is one node around its first point.
    centre = np.repeat(np.arange(parts) * vectors, vectors)
    paths, radius = [centre], int(_gaps(flat, flat[centre]).max(initial=0))
    while radius:
        radius //= 4
        centre = _split(flat, centre, radius)
        paths.append(centre)
    order = np.lexsort(paths[::-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    nodes = []
    for level, path in enumerate(paths):
        path = path[order]
        low = np.flatnonzero(np.diff(path, prepend=-1))
        reach = np.maximum.reduceat(_gaps(flat[order], flat[path]), low) if len(low) else low
        nodes.append(np.stack([place[path[low]], low, np.append(low[1:], len(path))[: len(low)], reach, np.full(len(low), level)]))
    named = dict(zip(("centre", "low", "high", "reach", "level"), np.concatenate(nodes, axis=1)))
    return named | {"order": order, "points": flat[order]}


def _split(points: np.ndarray, centre: np.ndarray, radius: int) -> np.ndarray:
    """Centres of the next level: each node keeps its own and takes more until all points are within the radius."""
    new = centre.copy()
    left = np.flatnonzero(_gaps(points, points[new]) > radius)
    while len(left):
        # The first uncovered point of every node becomes a centre for those near it.
        _, first, node = np.unique(centre[left], return_index=True, return_inverse=True)
        chosen = left[first][node]
        near = _gaps(points[left], points[chosen]) <= radius
        new[left[near]] = chosen[near]
        left = left[~near]
    return new


def assign(trees: dict[str, np.ndarray], codebooks: np.ndarray) -> np.ndarray:
    """The nearest entry of ``codebooks(part, entry, component)`` for every point in tree order; of equally near ones the first."""
    points, level = trees["points"], trees["level"]
    found = np.full(len(points), -1, np.int16)
    size = len(points) // max(len(codebooks), 1)
    for depth in range(int(level.max(initial=-1)) + 1):
        nodes = np.flatnonzero(level == depth)
        # A node is open if its points have no entry yet; a parent settles all that it covers.
        nodes = nodes[found[trees["low"][nodes]] < 0]
        for i in range(0, len(nodes), CELLS // codebooks.shape[1]):
            some = nodes[i : i + CELLS // codebooks.shape[1]]
            centre = trees["centre"][some]
            entries = codebooks[centre // size]
            gaps = np.zeros(entries.shape[:2], np.int64)
            for k in range(points.shape[1]):
                gaps += (points[centre, k, None] - entries[:, :, k]) ** 2
            best = gaps.argmin(axis=1)
            least = gaps[np.arange(len(some)), best]
            gaps[np.arange(len(some)), best] = np.iinfo(np.int64).max
            reach = trees["reach"][some]
            # Triangle inequality; the margin is far above the error of the roots.
            settled = (reach == 0) | (np.sqrt(gaps.min(axis=1)) * (1 - 1e-9) > np.sqrt(least) + 2 * np.sqrt(reach) + 1e-6)
            low, high = trees["low"][some[settled]], trees["high"][some[settled]]
            covered = high - low
            found[np.repeat(low - np.cumsum(covered) + covered, covered) + np.arange(covered.sum())] = np.repeat(best[settled], covered)
    return found


def _packed(arrays: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data), allow_pickle=False) as arrays:
        return dict(arrays)


def _vectors(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    values = batch.column("steps").flatten().to_numpy()
    return values.reshape(len(batch), parts, -1)


def _planted(parts: int):
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            trees = cover_trees(_vectors(rows, parts))
            columns = [pa.array([rows.column(k).to_pylist()], pa.list_(rows.column(k).type)) for k in ("vec_id", "label")]
            return pa.RecordBatch.from_arrays([*columns, pa.array([_packed(trees)], pa.binary())], names=["vec_id", "label", "trees"])

        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                part = batch.slice(i, BLOCK)
                if size + len(part) > BLOCK:
                    yield block()
                    held, size = [], 0
                held.append(part)
                size += len(part)
        if size:
            yield block()

    return plant


def _sums(codebooks: np.ndarray):
    """For every entry of the codebooks, the number and the sum of the points nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for packed in batch.column("trees"):
                trees = _unpacked(packed.as_py())
                found = assign(trees, codebooks)
                entry = np.arange(len(found)) // max(len(found) // parts, 1) * entries + found
                # Stretches of one entry are whole subtrees; cumulative sums give what they add.
                low = np.flatnonzero(np.diff(entry, prepend=-1))
                high = np.append(low[1:], len(entry))
                running = np.zeros((len(entry) + 1, width + 1), np.int64)
                running[1:, 0] = np.arange(1, len(entry) + 1)
                np.cumsum(trees["points"], axis=0, out=running[1:, 1:])
                np.add.at(total, entry[low], running[high] - running[low])
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["entry", "total"])

    return add


def _coded(codebooks: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(codebooks)
        for batch in batches:
            for ids, labels, packed in zip(*(batch.column(k) for k in ("vec_id", "label", "trees"))):
                trees = _unpacked(packed.as_py())
                found = assign(trees, codebooks)
                size = len(found) // parts
                gaps = _gaps(trees["points"], codebooks[np.arange(len(found)) // size, found])
                codes, error = np.empty(len(found), np.uint8), np.empty(len(found), np.int64)
                codes[trees["order"]], error[trees["order"]] = found, gaps
                codes, error = codes.reshape(parts, size).T, error.reshape(parts, size).sum(axis=0)
                columns = [ids.values, labels.values, pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return code


def _as_steps(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("long"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, label)`` and the codebooks ``(part, entry, component)`` they refer to.

    Components are rounded down to steps of 1/256 and vectors cut into equal parts. The
    codebook of a part begins with the vectors of the smallest vec_ids; rounds of
    assigning each part to its nearest entry and moving entries to the mean,
    rounded down, improve it. Returns ``(vec_id, label, code, error)``: one byte
    a part, and the squared distance to the entries in steps.

    A vector that is null or holds a null or non-finite component is left out, and so is one with
    a component beyond 2**26 steps or of another length than the vector with the smallest vec_id.
    Repeated rows count each time; with fewer vectors than entries, codebooks are
    shorter. An empty table gives an empty result and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte, so a codebook has 1 to 256 entries")
    held = vectors.select("vec_id", "label", F.col("embedding").alias("steps")).where(
        F.forall("steps", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * STEPS < MOST_STEPS)) & (F.size("steps") > 0)
    )
    held = held.withColumn("steps", _as_steps(F.col("steps")))
    first = held.orderBy(F.asc_nulls_last("vec_id"), "steps").limit(entries).select("steps").collect()
    width = len(first[0]["steps"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    held = held.where(F.size("steps") == width)
    if any(len(row["steps"]) != width for row in first):
        first = held.orderBy(F.asc_nulls_last("vec_id"), "steps").limit(entries).select("steps").collect()
    codebooks = np.array([row["steps"] for row in first], np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2).copy()

    kinds = {k: held.schema[k].dataType.simpleString() for k in ("vec_id", "label")}
    blocks = stored(held.mapInArrow(_planted(parts), f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, trees binary"), "cover-trees")
    for _ in range(rounds if first else 0):
        sums = blocks.select("trees").mapInArrow(_sums(codebooks), "entry long, total array<long>")
        place = F.posexplode("total").alias("column", "value")
        moved = sums.select("entry", place).groupBy("entry", "column").agg(F.sum("value").alias("value")).collect()
        total = np.zeros((codebooks.shape[0] * codebooks.shape[1], codebooks.shape[2] + 1), np.int64)
        for row in moved:
            total[row["entry"], row["column"]] = row["value"]
        used = total[:, 0] > 0
        codebooks.reshape(len(total), -1)[used] = total[used, 1:] // total[used, :1]
    return blocks.mapInArrow(_coded(codebooks), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every row of the ``embeddings`` table, with its error and that of its label."""
    coded, codebooks = compress(read_table(spark, tables_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    by_label = stored(by_label, "label-errors")
    if by_label.count() <= BROADCAST_LABELS:
        by_label = F.broadcast(by_label)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
