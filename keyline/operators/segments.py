"""Dividing rows into segments of similar profiles (k-means on built-in column functions).

Rows with equal profiles count as one weighted profile, so each pass reads the distinct profiles
only. A pass is one aggregation that returns a row per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = list[float]


def _closest(profile: Column, centres: list[Point]) -> Column:
    """The squared distance to the nearest centre and the centre's number, the first of equally near ones."""

    # the centres are one literal, not part of the generated code, so passes share compiled code
    def to(centre: Column, number: Column) -> Column:
        squares = F.zip_with(profile, centre, lambda x, y: (x - y) * (x - y))
        return F.struct(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b).alias("away"), number.alias("segment"))

    return F.array_min(F.transform(F.lit(centres), to))


def nearest(profile: Column, centres: list[Point]) -> Column:
    """The number of the centre nearest to a profile."""
    return _closest(profile, centres)["segment"]


def segment_centres(profiles: DataFrame, k: int, profile: str = "profile", unsettled: float = 0.01) -> list[Point]:
    """Centres that divide rows into ``k`` segments by :func:`nearest`.

    ``profile`` is an array of numbers, as long in every row. The first centre is the overall mean;
    while a segment is missing or empty, the profile farthest from its own centre starts a new one.
    The centres move to the means of their rows until no segment is empty and at most a share
    ``unsettled`` of the rows is nearer to the mean of another segment than to that of its own. With fewer than
    ``k`` distinct profiles each one is a segment. No rows give no centres.
    """
    weighted = profiles.groupBy(F.col(profile).alias("p")).agg(F.count(F.lit(1)).alias("w")).persist()
    try:
        distinct, rows = weighted.agg(F.count(F.lit(1)), F.sum("w")).first()
        if not distinct:
            return []
        k, width = min(k, distinct), len(weighted.first()["p"])
        means = [F.sum(F.get("p", F.lit(i)) * F.col("w")) / F.sum("w") for i in range(width)]
        before: list[Point] = []
        centres = [list(weighted.agg(*means).first())]
        while True:
            placed = weighted.select("p", "w", _closest(F.col("p"), centres).alias("now"), (nearest(F.col("p"), before) if before else F.lit(-1)).alias("last"))
            found = placed.groupBy("now.segment").agg(
                F.array(*means).alias("mean"),
                F.sum(F.when(F.col("now.segment") != F.col("last"), F.col("w")).otherwise(0)).alias("moved"),
                F.max(F.struct("now.away", "p")).alias("farthest"),
            )
            found = sorted(found.collect(), key=lambda row: row["segment"])  # one row per segment
            if len(before) == k and len(found) == k and sum(row["moved"] for row in found) <= unsettled * rows:
                return before
            before = centres if len(found) == k else []
            centres = [row["mean"] for row in found]
            if len(centres) < k:
                centres.append(max(row["farthest"] for row in found)["p"])
    finally:
        weighted.unpersist()
