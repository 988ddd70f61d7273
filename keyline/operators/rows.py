"""Row and partition transforms.

Column expressions are the default: they stay in the JVM and inside whole-stage code
generation. The partition-level operators take Python functions over pandas batches
(``mapInPandas``, Arrow transfer), for logic that expressions cannot state. They see a partition
as an iterator of batches, never as one materialised list, so memory stays bounded by the batch
size however large a partition or slice grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyline.functions.strings import split_words


def map_rows(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row out per row in: ``map_rows(df, pos=F.col("pos"), v10=F.col("v") * 10)``."""
    return df.select(*[e.alias(name) for name, e in exprs.items()])


def key_by(df: DataFrame, keys: list, value: Column | None = None, value_name: str = "value") -> DataFrame:
    """Make keyed records ``(keys..., value)``; the value defaults to ``1``."""
    key_cols = [k if isinstance(k, Column) else F.col(k) for k in keys]
    return df.select(*key_cols, (value if value is not None else F.lit(1)).alias(value_name))


def map_values(df: DataFrame, value: str, expr: Column) -> DataFrame:
    """Replace the value column, keeping keys (and the partitioning on them)."""
    return df.withColumn(value, expr)


def flatten_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Turn a struct key ``(a, b)`` plus a value into flat columns ``a, b, value``."""
    return df.select(f"{key}.*", value)


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where ``cond`` is true (null counts as false)."""
    return df.filter(cond)


def flat_map_words(df: DataFrame, value: str = "value", keep: list[str] | None = None, word: str = "word", idx: str | None = "idx") -> DataFrame:
    """One row per word of each line, with the 0-based position of the word in its line.

    Words follow :func:`keyline.functions.split_words`: an empty line gives one empty word, a line
    of only spaces gives none.
    """
    keep = keep or []
    words = split_words(value)
    if idx:
        return df.select(*keep, F.posexplode(words).alias(idx, word)).withColumn(idx, F.col(idx).cast("int"))
    return df.select(*keep, F.explode(words).alias(word))


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run ``fn`` once per partition over its iterator of pandas batches.

    ``fn`` may change the row count. Because it receives an iterator, state can be kept across
    the batches of one partition. Select only the columns ``fn`` needs first: pruning does not
    pass through Python.
    """
    return df.mapInPandas(fn, schema)


def map_partitions_with_index(
    df: DataFrame,
    fn: Callable[[int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
    index: str,
) -> DataFrame:
    """Run ``fn(index, batches)`` once for each slice, with all rows of the slice.

    The column ``index`` names the slice of each row; a null slice is left out. The rows come as an
    iterator of pandas batches without that column, so a slice larger than memory streams through.
    """
    output = to_arrow_schema(StructType.fromDDL(schema))

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (batch.to_pandas().drop(columns=[index]) for batch in batches)
        for frame in fn(key[0].as_py(), frames):
            yield pa.RecordBatch.from_pandas(frame, schema=output, preserve_index=False)

    # real types, not their names: Spark reads them to choose how it hands a group over
    run.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return df.filter(F.col(index).isNotNull()).groupBy(index).applyInArrow(run, schema)
