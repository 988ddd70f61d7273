"""Word jobs over text files of words (the ``word_lines`` table: one row per line).

Words of a line are cut at every single space (U+0020), with the JVM rule for empty strings:
kept between adjacent spaces and before a leading space, dropped at the end; an empty line is one
empty word and a line of only spaces has none. Tabs, punctuation, case and Unicode forms are kept,
so ``Word`` and ``word`` are different words and the empty string is a word.

Each ``(spark, data_dir)`` function reads ``<data_dir>/word_lines.parquet`` and returns a
DataFrame; the ones that write text folders create them under a fresh run folder
(:func:`keyline.session.new_run_dir`). The ``*_SQL`` constants state the same results in SQL over
a view named ``word_lines``, for checking.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.strings import code_point_length, path_matches, split_words
from keyline.operators.aggregates import count_by_key
from keyline.operators.layout import kept, saved
from keyline.operators.ordering import top_k
from keyline.operators.rows import flat_map_words
from keyline.operators.sketches import approx_distinct, approx_quantiles
from keyline.session import new_run_dir
from keyline.sources.tables import read_lines
from keyline.sources.text import select_files, with_min_splits, write_records, write_text

log = logging.getLogger("keyline")

# the word files proper: in/word*.txt, where * never crosses a '/'
WORD_FILES = "in/word*.txt"

# SQL pieces shared by the checks below: the word list of a line, and the word-file test
_WORDS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)
_IS_WORD_FILE = r"regexp_matches(path, '^in/word[^/]*\.txt$')"
_WORD_ROWS = f"SELECT unnest({_WORDS}) AS word FROM word_lines WHERE {_IS_WORD_FILE}"


def word_file_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Lines of the ``in/word*.txt`` files only; the path prefix is pushed to the Parquet scan."""
    lines = read_lines(spark, data_dir, "word_lines", columns or ["path", "value"])
    return select_files(lines, WORD_FILES)


def count_words(lines: DataFrame, value: str = "value", keys: list[str] | None = None) -> DataFrame:
    """``(keys..., word, n)``: occurrences of each word, combined per task before the shuffle."""
    keys = keys or []
    words = flat_map_words(lines, value, keep=keys, idx=None)
    return count_by_key(words, [*keys, "word"], "n")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words of the word files and write ``(word,n)`` lines three times.

    The counts are kept in memory for the first two writes (the first fills the cache, the
    second reads it), released, and written a third time from a recomputation. All three folders
    hold the same lines. Returns the counts ``(word, n)``.
    """
    counts = count_words(word_file_lines(spark, data_dir))
    run = new_run_dir(spark, "word_count")
    with kept(counts, "memory"):
        write_records(counts, f"{run}/first")
        write_records(counts, f"{run}/second")
        rows = saved(counts, f"{run}/rows")
    write_records(counts, f"{run}/third")
    log.info("word_count wrote %s/{first,second,third}", run)
    return rows


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_WORD_ROWS}) GROUP BY word"


def word_count_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count kept on local disk only, written twice as ``(word,n)`` lines."""
    counts = count_words(word_file_lines(spark, data_dir))
    run = new_run_dir(spark, "word_count_disk")
    with kept(counts, "disk"):
        write_records(counts, f"{run}/first")
        write_records(counts, f"{run}/second")
        rows = saved(counts, f"{run}/rows")
    log.info("word_count_disk wrote %s/{first,second}", run)
    return rows


WORD_COUNT_DISK_SQL = WORD_COUNT_SQL


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every line: ``(path, line_no, idx, word)``."""
    lines = read_lines(spark, data_dir, "word_lines")
    return flat_map_words(lines, "value", keep=["path", "line_no"], idx="idx").select("path", "line_no", "idx", "word")


FLAT_MAP_SQL = (
    "SELECT path, line_no, CAST(unnest(range(len(w))) AS INTEGER) AS idx, unnest(w) AS word "
    f"FROM (SELECT path, line_no, {_WORDS} AS w FROM word_lines)"
)


def line_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: number of lines and the longest line in code points."""
    lines = read_lines(spark, data_dir, "word_lines", ["path", "value"])
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(code_point_length("value")).cast("int").alias("max_len"),
    )


LINE_COUNT_BY_FILE_SQL = (
    "SELECT path, count(*) AS n, CAST(max(length(value)) AS INTEGER) AS max_len FROM word_lines GROUP BY path"
)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word in each file: ``(path, word, n)``."""
    lines = read_lines(spark, data_dir, "word_lines", ["path", "value"])
    return count_words(lines, keys=["path"])


WORD_COUNT_BY_FILE_SQL = (
    f"SELECT path, word, count(*) AS n FROM (SELECT path, unnest({_WORDS}) AS word FROM word_lines) GROUP BY path, word"
)


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all word occurrences and distinct words of the word files.

    Counted as words per word first (combined per task), then summed, so no single task sees
    every word occurrence.
    """
    counts = count_words(word_file_lines(spark, data_dir))
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


DISTINCT_WORDS_SQL = f"SELECT count(*) AS n_words, count(DISTINCT word) AS n_distinct FROM ({_WORD_ROWS})"


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of the word files, ties by word: ``(rank, word, n)``."""
    counts = count_words(word_file_lines(spark, data_dir))
    return top_k(counts, k, [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


TOP_WORDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n "
    f"FROM (SELECT word, count(*) AS n FROM ({_WORD_ROWS}) GROUP BY word) ORDER BY n DESC, word LIMIT 10"
)


def common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words found both in the word files and in the other text files.

    One scan and one shuffle: each word carries whether its line came from a word file, and
    grouping by word (combined per task first) keeps words seen on both sides.
    """
    lines = read_lines(spark, data_dir, "word_lines", ["path", "value"])
    tagged = lines.select(path_matches("path", WORD_FILES).alias("_in"), "value")
    words = flat_map_words(tagged, keep=["_in"], idx=None)
    both = words.groupBy("word").agg(F.bool_or("_in").alias("_any"), F.bool_and("_in").alias("_all"))
    return both.filter(F.col("_any") & ~F.col("_all")).select("word")


COMMON_WORDS_SQL = (
    f"SELECT DISTINCT word FROM (SELECT unnest({_WORDS}) AS word FROM word_lines WHERE {_IS_WORD_FILE}) "
    f"INTERSECT SELECT DISTINCT word FROM (SELECT unnest({_WORDS}) AS word FROM word_lines WHERE NOT {_IS_WORD_FILE})"
)


def copy_text_dir(spark: SparkSession, data_dir: str, min_splits: int = 5) -> DataFrame:
    """Copy every line of every text file into a new text folder, read with at least
    ``min_splits`` input splits. Returns the lines copied."""
    lines = with_min_splits(read_lines(spark, data_dir, "word_lines", ["value"]), min_splits)
    run = new_run_dir(spark, "copy_text_dir")
    write_text(lines, f"{run}/out")
    log.info("copy_text_dir wrote %s/out", run)
    return lines


COPY_TEXT_DIR_SQL = "SELECT value FROM word_lines"


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words in the word files (HyperLogLog sketch, ~1% error)."""
    words = flat_map_words(word_file_lines(spark, data_dir), idx=None)
    return approx_distinct(words, "word", name="est")


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line length in code points over all files."""
    lines = read_lines(spark, data_dir, "word_lines", ["value"])
    lengths = lines.select(code_point_length("value").alias("len"))
    return approx_quantiles(lengths, "len", [0.5, 0.9, 0.99], accuracy=10_000, p_name="p", name="len")


def word_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of the word files: where it first occurs, by file name then line then position.

    One aggregation keeping the smallest ``(path, line_no, idx)`` per word, combined per task, so
    a very common word costs one partial row per task.
    """
    lines = word_file_lines(spark, data_dir, ["path", "line_no", "value"])
    words_at = flat_map_words(lines, keep=["path", "line_no"], idx="idx")
    first = words_at.groupBy("word").agg(F.min(F.struct("path", "line_no", "idx")).alias("_at"))
    return first.select("word", F.col("_at.path").alias("path"), F.col("_at.line_no").alias("line_no"), F.col("_at.idx").alias("idx"))


WORD_FIRST_SEEN_SQL = (
    "SELECT word, arg_min(path, (path, line_no, idx)) AS path, arg_min(line_no, (path, line_no, idx)) AS line_no, "
    "arg_min(idx, (path, line_no, idx)) AS idx FROM ("
    f"SELECT path, line_no, CAST(unnest(range(len(w))) AS INTEGER) AS idx, unnest(w) AS word "
    f"FROM (SELECT path, line_no, {_WORDS} AS w FROM word_lines WHERE {_IS_WORD_FILE})) GROUP BY word"
)


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word length in code points: how many distinct words of the word files have it, and the
    most frequent of them (ties by word) with its count.

    Words are counted first; one more aggregation over the distinct words keeps, per length, the
    smallest ``(-count, word)``, so no length gathers its words in a list.
    """
    counts = count_words(word_file_lines(spark, data_dir))
    per_len = counts.groupBy(F.length("word").cast("int").alias("len")).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("word"))).alias("_best"),
    )
    return per_len.select("len", "n_words", F.col("_best.word").alias("top_word"), (-F.col("_best.neg_n")).alias("top_n"))


WORD_LENGTH_HISTOGRAM_SQL = (
    "SELECT CAST(length(word) AS INTEGER) AS len, count(*) AS n_words, arg_min(word, (-n, word)) AS top_word, "
    f"max(n) AS top_n FROM ({WORD_COUNT_SQL}) GROUP BY length(word)"
)


def word_file_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """How characteristic each word is of each text file: ``(path, word, n, df, score)``.

    ``n`` is the word's count in the file, ``df`` the number of files that hold it and ``score`` is
    n * ln(files / df), 0 for a word of every file. Files without any word count as files.
    """
    lines = read_lines(spark, data_dir, "word_lines", ["path", "value"])
    counts = count_words(lines, keys=["path"])
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    files = lines.agg(F.count_distinct("path")).scalar()
    return counts.join(holding, "word").select("path", "word", "n", "df", (F.col("n") * F.log(files / F.col("df"))).alias("score"))


WORD_FILE_TFIDF_SQL = (
    "SELECT path, word, n, df, n * ln((SELECT count(DISTINCT path) FROM word_lines) / df) AS score "
    f"FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM ({WORD_COUNT_BY_FILE_SQL}))"
)


def word_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that stand together more often than chance would have it: ``(first, second, n, lift)``.

    ``lift`` is n * pairs / (pairs that begin with ``first`` * pairs that end with ``second``); only pairs
    above 1 are returned, decided in whole numbers. Pairs are counted once and stored, and the totals
    come from those counts.
    """
    words = read_lines(spark, data_dir, "word_lines", ["value"]).select(split_words("value").alias("w"))
    pairs = F.greatest(F.size("w") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("w", F.lit(1), pairs).alias("first"), F.slice("w", F.lit(2), pairs).alias("second"))
    counts = count_by_key(words.select(F.inline(neighbours).alias("first", "second")), ["first", "second"], "n")
    counts = saved(counts, f"{new_run_dir(spark, 'word_phrases')}/pairs")
    begin = counts.groupBy("first").agg(F.sum("n").alias("_a"))
    end = counts.groupBy("second").agg(F.sum("n").alias("_b"))
    joined = counts.join(begin, "first").join(end, "second").withColumn("_all", counts.agg(F.sum("n")).scalar())

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    lift = product("n", "_all").cast("double") / product("_a", "_b").cast("double")
    return joined.filter(product("n", "_all") > product("_a", "_b")).select("first", "second", "n", lift.alias("lift"))


WORD_PHRASES_SQL = (
    f"WITH p AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM (SELECT {_WORDS} AS w FROM word_lines) WHERE len(w) > 1), "
    "c AS (SELECT first, second, count(*) AS n FROM p GROUP BY ALL) "
    "SELECT first, second, n, n * total / (a * b) AS lift FROM (SELECT *, CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) AS a, "
    "CAST(sum(n) OVER (PARTITION BY second) AS DOUBLE) AS b, CAST(sum(n) OVER () AS DOUBLE) AS total FROM c) WHERE n * total > a * b"
)
