"""Vector codes against a plain version of Lloyd's rounds that measures every distance."""

import math

import numpy as np
import pytest

from caseflow.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    points = np.array([[math.floor(256 * x) for x in v] for v in vectors], np.int64).reshape(len(vectors), parts, -1)
    codebooks = points[:entries].transpose(1, 0, 2).copy()

    def gaps():
        return ((points[:, :, None] - codebooks[None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        nearest = gaps().argmin(axis=2)
        for p in range(parts):
            for e in range(codebooks.shape[1]):
                own = points[nearest[:, p] == e, p]
                if len(own):
                    codebooks[p, e] = own.sum(axis=0) // len(own)
    return gaps().argmin(axis=2), gaps().min(axis=2).sum(axis=1), codebooks


def made_up_vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    near = rng.normal(size=(9, 8))[rng.integers(9, size=n)] + rng.normal(size=(n, 8)) / 20
    near[::5] = near[0]
    near[1::7] = np.round(near[1::7])
    return near.tolist()


@pytest.mark.parametrize("n,entries", [(900, 16), (5, 16), (60, 1)])
def test_codes_equal_those_of_exact_distances(spark, n, entries):
    vectors = made_up_vectors(n)
    rows = spark.createDataFrame([(i, v, i % 3) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int").repartition(3)
    coded, codebooks = vector_codes.compress(rows, parts=4, entries=entries)
    codes, error, expected = plain(vectors, 4, entries, 2)
    assert (codebooks == expected).all()
    assert {r["vec_id"]: (list(r["code"]), r["error"]) for r in coded.collect()} == {i: (codes[i].tolist(), error[i]) for i in range(n)}


def test_every_node_covers_its_points():
    points = np.array(made_up_vectors(300)).reshape(300, 2, 4) * 100
    trees = vector_codes.cover_trees(points.astype(np.int64))
    for centre, low, high, reach in zip(*(trees[k] for k in ("centre", "low", "high", "reach"))):
        assert low <= centre < high and vector_codes._gaps(trees["points"][low:high], trees["points"][centre]).max() == reach


def test_unusable_vectors_are_left_out(spark, workdir):
    good = made_up_vectors(40, 3)
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [1e30] * 8, [0.5] * 4]
    wide = lambda v: None if v is None else v * (16 // 8)
    rows = [(i, wide(v), None if i % 4 else 7) for i, v in enumerate(good + odd + [good[3]])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    found = {r["vec_id"]: r for r in vector_codes.embedding_codes(spark, workdir).collect()}
    assert set(found) == {*range(40), 47}
    assert found[47]["code"] == found[3]["code"] and len(found[3]["code"]) == 32
    for label in (None, 7):
        same = [r for r in found.values() if (None if r["vec_id"] % 4 else 7) == label]
        assert {r["label_error"] for r in same} == {sum(r["error"] for r in same)}


def test_empty_table(spark):
    coded, codebooks = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert coded.count() == 0 and codebooks.size == 0
