"""Cutting (course, teacher) out of access-log lines such as ``http://java.cc.example/zs``.

Rule: split the line at every ``/``, keeping empty fields between adjacent slashes and dropping
empty fields at the end (JVM ``split``). The teacher is the last field; the course is the
second-to-last field up to its first ``.``. A line with fewer than two fields, or whose
second-to-last field is made only of dots, is unparseable. Nothing is trimmed, case-folded or
decoded, so ``http://h.example/c/8?x=1`` gives ``(c, 8?x=1)``.

The native form uses ``rtrim`` and ``substring_index`` only: no regular expression and no array
per row, so it stays inside whole-stage code generation. :func:`parse_course_teacher_arrow` is the same
rule in Arrow kernels, for row functions over Arrow batches.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyline.functions._cols import as_col


def _pieces(value):
    v = as_col(value)
    body = F.rtrim(v, F.lit("/"))
    teacher = F.substring_index(body, "/", -1)
    parent = F.substring_index(F.substring_index(body, "/", -2), "/", 1)
    only_dots = (parent != F.lit("")) & (F.ltrim(parent, F.lit(".")) == F.lit(""))
    ok = (F.instr(body, "/") > 0) & ~only_dots
    course = F.substring_index(parent, ".", 1)
    return ok, course, teacher


def url_segments(value) -> Column:
    """``struct(course, teacher)``; both fields null when the line is unparseable."""
    ok, course, teacher = _pieces(value)
    return F.struct(F.when(ok, course).alias("course"), F.when(ok, teacher).alias("teacher"))


def _cut_last(text: pa.Array) -> tuple[pa.Array, pa.Array]:
    # with a "/" put in front, every line splits into exactly two parts at its last "/":
    # (text after it, text before it); without a "/" of its own, the whole line comes after
    parts = pc.split_pattern(pc.binary_join_element_wise("/", text, ""), "/", max_splits=1, reverse=True)
    return pc.list_element(parts, 1), pc.list_element(parts, 0)


def parse_course_teacher_arrow(values: pa.Array) -> pa.StructArray:
    """The same rule over an Arrow array of lines, as a struct array of ``course`` and ``teacher``.

    Used inside Arrow-batched Python functions; every step is a vectorised Arrow kernel.
    """
    values = values.cast(pa.string())
    body = pc.utf8_rtrim(values, characters="/")
    has_slash = pc.greater_equal(pc.find_substring(body, "/"), 0)
    teacher, head = _cut_last(body)
    parent, _ = _cut_last(head)
    only_dots = pc.and_(pc.greater(pc.utf8_length(parent), 0), pc.equal(pc.utf8_ltrim(parent, characters="."), ""))
    ok = pc.fill_null(pc.and_(has_slash, pc.invert(only_dots)), False)
    course = pc.list_element(pc.split_pattern(parent, ".", max_splits=1), 0)
    nothing = pa.nulls(len(values), pa.string())
    return pa.StructArray.from_arrays(
        [pc.if_else(ok, course, nothing), pc.if_else(ok, teacher, nothing)], names=["course", "teacher"]
    )


def parse_course_teacher_pandas(values: pd.Series) -> pd.DataFrame:
    """:func:`parse_course_teacher_arrow` for a pandas Series; returns ``course`` and ``teacher``."""
    parsed = parse_course_teacher_arrow(pa.array(values, type=pa.string(), from_pandas=True))
    out = pd.DataFrame({"course": parsed.field("course").to_pylist(), "teacher": parsed.field("teacher").to_pylist()})
    return out.astype(object)
