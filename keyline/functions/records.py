"""Text form of records, for writing keyed results as lines.

A row prints as a tuple ``(a,b,c)`` with no spaces, a group (array) as ``[1, 2, 3]``, a nested
struct as a nested tuple and a null as ``null``. Strings are written as they are, with no quotes.
Built from ``format_string``, ``concat`` and ``array_join`` so it runs as native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        parts = [_text(c.getField(f.name), f.dataType) for f in dtype.fields]
        return F.when(c.isNull(), F.lit("null")).otherwise(
            F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
        )
    if isinstance(dtype, T.ArrayType):
        inner = F.transform(c, lambda x: _text(x, dtype.elementType))
        return F.when(c.isNull(), F.lit("null")).otherwise(
            F.concat(F.lit("["), F.array_join(inner, ", ", "null"), F.lit("]"))
        )
    return F.coalesce(c.cast("string"), F.lit("null"))


def record_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One ``(c1,c2,...)`` line per row over ``columns`` (default: all columns)."""
    cols = columns or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [_text(F.col(c), fields[c]) for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))

