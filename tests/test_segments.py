"""Segments of users by weekday, compared with their own means in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from keyline.operators.segments import nearest, segment_centres
from keyline.plans.userdays import user_segments, weekday_profiles


def share_settled(profiles: np.ndarray, segments: np.ndarray) -> float:
    """The share of rows that are no farther from their own segment's mean than from any other."""
    means = np.array([profiles[segments == s].mean(0) for s in np.unique(segments)])
    distances = ((profiles[:, None] - means) ** 2).sum(2)
    own = distances[np.arange(len(profiles)), np.searchsorted(np.unique(segments), segments)]
    return (own <= distances.min(1) + 1e-12).mean()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_users_lie_nearest_to_their_own_segment(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    profiles = {r["user_id"]: r["profile"] for r in weekday_profiles(spark, data_dir).collect()}
    found = user_segments(spark, data_dir).collect()
    assert sorted(r["user_id"] for r in found) == sorted(profiles)
    points, segments = np.array([profiles[r["user_id"]] for r in found]), np.array([r["segment"] for r in found])
    assert np.allclose(points.sum(1), 1)
    assert set(segments) == set(range(min(5, len(np.unique(points, axis=0)))))
    assert share_settled(points, segments) >= 0.99


@pytest.mark.parametrize("distinct,rows", [(0, 0), (1, 4), (3, 300), (5, 5), (6, 2000), (400, 400)])
def test_no_segment_is_empty(spark, distinct, rows):
    rng = np.random.default_rng(distinct)
    kinds = rng.random((max(distinct, 1), 2)) ** 8  # most lie close together
    points = kinds[[i if i < distinct else 0 for i in range(rows)]]  # the first one holds nearly all rows
    df = spark.createDataFrame([(p.tolist(),) for p in points], "profile array<double>")
    centres = segment_centres(df, 5)
    assert len(centres) == min(5, distinct)
    if centres:
        found = df.select("profile", nearest(df["profile"], centres).alias("s")).collect()
        segments = np.array([r["s"] for r in found])
        assert len(set(segments)) == len(centres)
        assert share_settled(np.array([r["profile"] for r in found]), segments) >= 0.99
