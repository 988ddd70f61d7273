"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.session import new_run_dir
from keyline.sources.tables import read_table

#: Characters hashed at a time, so that temporary arrays stay small for any text length.
BLOCK_CHARS = 1 << 19


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` as (doc_id, text)."""
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, so other columns can have any names."""
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker and used again by its later tasks.

    Functions reach the workers by value, so their modules' variables don't outlive a task.
    """
    import sys
    import types

    kept = vars(sys.modules.setdefault("_keyline_worker", types.ModuleType("_keyline_worker")))
    if name not in kept:
        kept[name] = make()
    return kept[name]


def map_batches(
    df: DataFrame, make: Callable[..., Callable[[dict], dict]], schema: str, kept: tuple[str, Callable[[], object]] | None = None
) -> DataFrame:
    """Run a function over Arrow batches of ``df``.

    ``make`` runs once per task and returns the function, which gets a dictionary of column name
    to Python list and returns one for ``schema``. A column named ``id`` stays an Arrow array, so an
    operator can hand a whole row through as the id. ``kept`` (see :func:`kept_in_worker`) names something
    costly that ``make`` gets.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make(kept_in_worker(*kept)) if kept else make()
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            out = function({name: c if name == "id" else c.to_pylist() for name, c in columns.items()})
            if out:
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(out.values(), target, strict=True)],
                    schema=target,
                )

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Cuts the lineage as a checkpoint does, in compressed columns that later reads can prune.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(id_col: Column) -> Column:
    """Whether a row is kept apart for measuring: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (all, if it has fewer), chosen by a hash of ``id``."""
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))  # one row per label
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / float(1 << 32)
    return rows.join(F.broadcast(sizes), label).filter(share * F.col("_n") < per_label).drop("_n")


def text_blocks(texts: list[str], n: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Cut texts into blocks of code points for hashing n-grams of up to ``n`` characters.

    Yields (codes, first, starts, ends): ``codes`` holds the block and the ``n - 1`` codes after it,
    and the n-grams of text ``first + i`` begin at positions ``starts[i]`` to ``ends[i] - 1``. Each
    text is followed by ``n - 1`` zeros, so no n-gram reaches into the next one. A text longer than
    a block comes in several.
    """
    i = 0
    while i < len(texts):
        j, size = i, 0
        while j < len(texts) and (j == i or size + len(texts[j]) < BLOCK_CHARS):
            size += len(texts[j]) + n - 1
            j += 1
        lengths = np.array([len(t) for t in texts[i:j]])
        joined = ("\0" * (n - 1)).join([*texts[i:j], ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum(lengths + n - 1) - lengths - n + 1
        for at in range(0, max(1, size - n + 1), BLOCK_CHARS):
            to = min(at + BLOCK_CHARS, size - n + 1)
            yield codes[at : to + n - 1], i, np.clip(starts, at, to) - at, np.clip(starts + lengths, at, to) - at
        i = j


def ngram_buckets(codes: np.ndarray, n: int, longest: int, bits: int) -> np.ndarray:
    """The hash bucket of the ``n``-gram at each position of a block made for ``longest``."""
    count = len(codes) - longest + 1
    h = np.full(count, n, np.uint32)
    for k in range(n):
        h *= np.uint32(0x9E3779B1)
        h ^= codes[k : k + count]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA77)
    return h >> np.uint32(32 - bits)
