"""String column expressions with the splitting and length rules of JVM text tools.

``String.split`` on the JVM keeps empty strings between adjacent separators and before a leading
one, but drops empty strings at the end; an empty input gives one empty string and an input made
only of separators gives nothing. Spark SQL's ``split`` keeps trailing empty strings and turns an
empty input into an empty array, so these helpers restore the JVM rule with built-in expressions
(no Python per row).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyline.functions._cols import as_col


def split_keep_inner(value, sep: str) -> Column:
    """Split ``value`` at every occurrence of the one-character ``sep``, JVM style.

    ``"a  b" -> ["a", "", "b"]``, ``" a" -> ["", "a"]``, ``"a b  " -> ["a", "b"]``,
    ``"" -> [""]``, ``"  " -> []``. Null stays null.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    v = as_col(value)
    trimmed = F.rtrim(v, F.lit(sep)) if sep != " " else F.rtrim(v)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def split_regex_keep_inner(value, pattern: str) -> Column:
    """As :func:`split_keep_inner` for a general regular expression separator.

    The array is cut after its last non-empty element, which drops trailing empty strings.
    """
    v = as_col(value)
    parts = F.split(v, pattern, -1)
    non_empty = F.filter(F.transform(parts, lambda x, i: F.when(x != "", i + 1)), lambda x: x.isNotNull())
    last = F.coalesce(F.array_max(non_empty), F.lit(0))
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .otherwise(F.slice(parts, 1, last))
    )


def split_words(value) -> Column:
    """Words of a line: split at every single space (U+0020), JVM rule for trailing spaces."""
    return split_keep_inner(value, " ")


def code_point_length(value) -> Column:
    """Length in Unicode code points (what Spark's ``length`` returns)."""
    return F.length(as_col(value))


def utf16_length(value) -> Column:
    """Length in UTF-16 code units, as JVM ``String.length`` counts it."""
    return F.floor(F.octet_length(F.encode(as_col(value), "UTF-16BE")) / 2).cast("int")


def glob_to_regex(pattern: str) -> str:
    """Translate a file glob to an anchored regular expression over slash-separated paths.

    ``*`` matches any run of characters except ``/``, ``?`` one such character; ``[...]`` classes
    pass through; everything else is literal.
    """
    out = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def path_matches(path, pattern: str) -> Column:
    """True where ``path`` matches the glob ``pattern`` (``*`` never crosses ``/``).

    The literal prefix and suffix are also tested with ``startswith`` / ``endswith`` so that a
    Parquet scan can skip row groups by the prefix before the regular expression runs.
    """
    p = as_col(path)
    cond = p.rlike(glob_to_regex(pattern))
    prefix = re.split(r"[*?\[]", pattern, maxsplit=1)[0]
    if prefix and prefix != pattern:
        cond = p.startswith(prefix) & cond
    tail = re.split(r"[*?\]]", pattern)[-1]
    if tail and tail != pattern:
        cond = cond & p.endswith(tail)
    return cond
