"""Centroid clustering of vectors whose dimensions are spread over the cluster.

The vectors are rounded to integers and cut into blocks of columns, each stored on its own, for chunks of
some thousand vectors. In each round a task that holds a block gets only the centroids' slice of the same
columns. It computes exact partial distances; added up over the blocks of a chunk, they give every
vector its nearest centroid. Each block then updates its own slice from the vectors assigned.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import stored
from keyline.sources.tables import read_table

CHUNK = 2048
WIDTH = 16


def whole_vectors(df: DataFrame, dimensions: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector has that many components, all of them finite numbers."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.filter((F.size("vector") == dimensions) & ~odd)


def column_blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(chunk, block, ids, components): the vectors' columns in blocks, as rounded 32-bit integers.

    Only the first block of a chunk has its ids.
    """
    # the square of a distance must fit 63 bits
    limit = min(1 << 30, int((2.0**62 / dimensions) ** 0.5 / 2))
    id_type = vectors.schema["id"].dataType.simpleString()

    def cut(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            rounded = np.floor(scale * batch.column("vector").flatten().to_numpy().reshape(-1, dimensions))
            if len(rounded) and np.abs(rounded).max() > limit:
                raise ValueError(f"components beyond {limit / scale:.0f} have no exact 64-bit distances")
            for at in range(0, len(rounded), CHUNK):
                part = rounded[at : at + CHUNK].astype("<i4")
                ids = batch.column("id").slice(at, CHUNK)
                starts = range(0, dimensions, WIDTH)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * len(starts), pa.int64()),
                        pa.array(range(len(starts)), pa.int32()),
                        pa.array([ids.to_pylist(), *[None] * (len(starts) - 1)], pa.list_(ids.type)),
                        pa.array([part[:, k : k + WIDTH].tobytes() for k in starts], pa.binary()),
                    ],
                    names=["chunk", "block", "ids", "components"],
                )
                number += 1

    return vectors.mapInArrow(cut, f"chunk long, block int, ids array<{id_type}>, components binary")


def nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(chunk, clusters, distances) for each chunk: every vector's nearest centroid, the first of equally near ones."""
    slices = [centroids[:, k : k + WIDTH] for k in range(0, centroids.shape[1], WIDTH)]

    def partial(batches):
        for batch in batches:
            sums = []
            for block, data in zip(batch.column("block").to_pylist(), batch.column("components").to_pylist(), strict=True):
                own = slices[block]
                part = np.frombuffer(data, "<i4").reshape(-1, own.shape[1]).astype(np.int64)
                sums.append(((part**2).sum(1)[:, None] - 2 * (part @ own.T) + (own**2).sum(1)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(sums, pa.binary())], names=["chunk", "distances"])

    def added(table: pa.Table) -> pa.Table:
        parts = (np.frombuffer(p.as_buffer(), np.int64) for p in table.column("distances"))
        distances = reduce(np.add, parts).reshape(-1, len(centroids))
        first = distances.argmin(1)
        found = {"clusters": first.astype("<i4").tobytes(), "distances": distances[np.arange(len(first)), first].astype("<i8").tobytes()}
        return pa.table({"chunk": table.column("chunk")[:1], **{k: pa.array([v], pa.binary()) for k, v in found.items()}})

    distances = blocks.select("chunk", "block", "components").mapInArrow(partial, "chunk long, distances binary")
    return distances.groupBy("chunk").applyInArrow(added, "chunk long, clusters binary, distances binary")


def moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids as the means of their vectors, rounded down; one without vectors stays."""
    count = len(centroids)

    def summed(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                clusters = np.frombuffer(row["clusters"], "<i4")
                part = np.frombuffer(row["components"], "<i4").reshape(len(clusters), -1)
                total = sums.setdefault(row["block"], np.zeros((count, part.shape[1] + 1), np.int64))
                total += (clusters == np.arange(count)[:, None]).astype(np.int64) @ np.hstack([part, np.ones((len(part), 1), np.int64)])
        for block, total in sums.items():
            cluster, column = np.divmod(np.arange(total[:, :-1].size), total.shape[1] - 1)
            place = {"cluster": cluster, "place": block * WIDTH + column, "total": total[:, :-1].ravel(), "n": total[cluster, -1]}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in place.items()})

    pairs = blocks.select("chunk", "block", "components").join(assigned.select("chunk", "clusters"), "chunk")
    sums = pairs.drop("chunk").mapInArrow(summed, "cluster long, place long, total long, n long")
    means = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0")
    new = centroids.copy()
    for row in means.select("cluster", "place", F.expr("(total - pmod(total, n)) div n").alias("mean")).collect():  # one per component
        new[row["cluster"], row["place"]] = row["mean"]
    return new


def cluster_vectors(
    df: DataFrame, clusters: int, rounds: int, dimensions: int, scale: int = 256, seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``clusters`` centroids after ``rounds`` rounds of Lloyd's algorithm.

    Returns the rows (<id_col>, cluster, distance) and the centroids. Components are multiplied by ``scale``
    and rounded down; distances are squared. The first centroids are the vectors whose ``seed:id`` has the
    smallest SHA-256. Rows with a null vector, another number of components or one that is null or not finite
    are left out. Repeated rows are assigned each; with fewer vectors than ``clusters`` there are fewer
    centroids. An empty table gives an empty result.
    """
    vectors = whole_vectors(df, dimensions, id_col, vector_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("None"))).cast("binary"), 256)
    first = vectors.orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.floor(scale * np.array([row["vector"] for row in first]).reshape(-1, dimensions)).astype(np.int64)
    blocks = stored(column_blocks(vectors, dimensions, scale), "column-blocks")
    for _ in range(rounds if first else 0):
        centroids = moved(blocks, nearest(blocks, centroids), centroids)

    id_type = vectors.schema["id"].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids = batch.column("ids")[row].values
                numbers = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in (("clusters", "<i4"), ("distances", "<i8")))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, numbers)], names=["id", "cluster", "distance"])

    assigned = blocks.filter("block = 0").select("chunk", "ids").join(nearest(blocks, centroids), "chunk").drop("chunk")
    found = assigned.mapInArrow(rows, f"id {id_type}, cluster int, distance long")
    return stored(found, "clustered-vectors").withColumnRenamed("id", id_col), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, with how tight each is and its centroid's digest."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    found, centroids = cluster_vectors(vectors, clusters=40, rounds=5, dimensions=64, seed=2)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    tightness = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    tightness = tightness.withColumn("inertia", found.select(F.sum("distance")).scalar())
    named = tightness.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
