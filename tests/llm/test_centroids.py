"""Clustering against a plain version of the same rounds."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from keyline.llm import centroids


def plain_rounds(vectors: dict[int, list[float]], clusters: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list]:
    points = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:clusters]]
    for turn in range(rounds + 1):
        found = {}
        for i, p in points.items():
            distances = [sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centres]
            found[i] = (distances.index(min(distances)), min(distances))
        for k in range(len(centres)) if turn < rounds else ():
            own = [points[i] for i, (c, _) in found.items() if c == k]
            centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centres[k]
    return found, centres


@pytest.mark.parametrize("dimensions", [3, 40])
def test_clusters_match_plain_rounds(spark, dimensions):
    numbers = np.random.default_rng(dimensions)
    vectors = {i: (numbers.normal(size=dimensions) + 3 * (i % 4)).round(2).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 420)}  # a common vector
    df = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<float>").repartition(3)
    vectors = {i: np.array(v, np.float32).astype(float).tolist() for i, v in vectors.items()}
    found, centres = centroids.cluster_vectors(df, 7, 4, dimensions, seed=3)
    expected, expected_centres = plain_rounds(vectors, 7, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centres.tolist() == expected_centres


def test_odd_vectors(spark):
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [9.0, 9.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [1.0, float("-inf")]), (7, [1.0])]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    found, _ = centroids.cluster_vectors(df, 5, 2, 2)
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert centroids.cluster_vectors(df.filter("false"), 5, 2, 2)[0].count() == 0
