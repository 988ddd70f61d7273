"""Data layout and reuse: repartitioning, merging partitions, caching, checkpoints, side effects.

Caching keeps a computed result for several sinks; :func:`kept` is a context manager so the
cache entry is always released, even when a write fails. A checkpoint writes the rows to the
shared checkpoint folder and returns a DataFrame that reads them back, cutting the lineage so a
lost executor never forces a recompute from the source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from keyline.session import ensure_checkpoint_dir

STORAGE_LEVELS = {
    "memory": StorageLevel.MEMORY_ONLY,
    "memory_and_disk": StorageLevel.MEMORY_AND_DISK,
    "disk": StorageLevel.DISK_ONLY,
}


def repartition_rows(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Redistribute rows into exactly ``n`` partitions: round robin, or hashed on ``keys``."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


def coalesce_rows(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle; never adds partitions."""
    return df.coalesce(n)


@contextmanager
def kept(df: DataFrame, level: str = "memory") -> Iterator[DataFrame]:
    """Keep ``df`` at ``level`` (``memory``, ``memory_and_disk`` or ``disk``) for the block.

    The first action fills the cache; later ones read it. On exit the entry is released and
    waited for, so later plans never silently reuse it.
    """
    df.persist(STORAGE_LEVELS[level])
    try:
        yield df
    finally:
        df.unpersist(blocking=True)


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Save the rows in the session's checkpoint folder and return a frame reading them back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write the rows to the new folder ``path`` as Parquet and return a frame reading them back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def foreach_partition(df: DataFrame, fn: Callable[[Iterator], None]) -> None:
    """Run ``fn`` on the executors once per partition, with an iterator of its rows.

    A task can run more than once (retries, lost executors), so ``fn`` must be idempotent:
    write to a name derived from the partition's content, not append.
    """
    df.foreachPartition(fn)


def foreach_partition_batches(df: DataFrame, fn: Callable[[Iterator], None]) -> None:
    """Run ``fn`` on the executors once per partition, with an iterator of its Arrow record
    batches; the columnar form of :func:`foreach_partition` for side effects over many rows.

    The same retry rule applies: ``fn`` must be idempotent.
    """

    def run(batches):
        fn(batches)
        return iter(())

    df.mapInArrow(run, "_done boolean").write.format("noop").mode("overwrite").save()


def write_from_partitions(df: DataFrame, fn: Callable[[Iterator], Iterator], schema: str, path: str) -> None:
    """Run ``fn`` on the executors once per partition and write the rows it yields to the new folder ``path``.

    ``fn`` gets the partition's Arrow record batches and yields record batches of ``schema``; each partition
    leaves one JSON file at most. Spark does the writing, so the folder can be in any storage it reaches, and a
    task that runs twice leaves its file once. Use :func:`foreach_partition_batches` for effects that aren't files.
    """
    df.mapInArrow(fn, schema).write.json(path)
