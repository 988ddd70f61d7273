"""Validation of ``user_id,day`` lines.

A line is valid when, after removing white space (carriage return included) around the line and
around each field, it has exactly two comma-separated fields: a non-empty ``user_id`` (case kept)
and a real calendar date written ``YYYY-MM-DD``. Everything else (headers, a third field, a
missing day, month 13, cut-off lines, empty lines) is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyline.functions._cols import as_col

# white space removed around the line and around each field (the JVM regex class \s)
WHITE_SPACE = " \t\n\r\f\u000b"
_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(WHITE_SPACE))


def user_day_struct(value) -> Column:
    """``struct(user_id string, day date)``; both null for an invalid line."""
    line = _strip(as_col(value))
    head = F.substring_index(line, ",", 1)
    tail = F.substring_index(line, ",", -1)
    # exactly one comma: the text before the first and after the last comma cover the rest
    two_fields = (F.instr(line, ",") > 0) & (F.length(head) + F.length(tail) + 1 == F.length(line))
    user = _strip(head)
    day_text = _strip(tail)
    day = F.when(day_text.rlike(_DAY_SHAPE) & ~day_text.startswith("0000"), F.try_to_date(day_text, "yyyy-MM-dd"))
    ok = F.coalesce(two_fields & (user != F.lit("")) & day.isNotNull(), F.lit(False))
    return F.struct(F.when(ok, user).alias("user_id"), F.when(ok, day).alias("day"))


def with_user_day(df, value: str = "value"):
    """Add ``user_id`` and ``day`` columns (null for invalid lines) and a boolean ``valid``."""
    parsed = df.withColumn("_ud", user_day_struct(value))
    return (
        parsed.withColumn("user_id", F.col("_ud.user_id"))
        .withColumn("day", F.col("_ud.day"))
        .withColumn("valid", F.col("_ud.user_id").isNotNull())
        .drop("_ud")
    )
