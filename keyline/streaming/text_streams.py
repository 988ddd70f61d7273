"""Streaming text jobs: running counts and filtered appends over line files arriving in a folder.

Each job reads new Parquet line files (``path, line_no, value``) from a source folder as they
appear, keeps its progress and state in a checkpoint folder, and can be stopped and restarted at
any time without losing or repeating input.

Running counts and sessions are kept in an output table with one row per key: each micro-batch writes the
table anew as the version with its number (:class:`keyline.sources.versions.VersionedTable`), from the version
before and what the batch changes. A micro-batch that is replayed after a failure writes the same version
again, and replaced versions are removed, so the table neither repeats input nor grows with the number of
batches. Filtered lines go to a file sink, whose commit log makes appends exactly-once.

Grouped state grows with the number of distinct keys; for large key spaces run the session with
the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``). ``state_partitions``
fixes how many partitions the state is spread over when a checkpoint is created.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyline.functions.strings import code_point_length, path_matches
from keyline.functions.urls import url_segments
from keyline.functions.userdays import with_user_day
from keyline.operators.moments import event_spans, merged_sessions
from keyline.operators.rows import flat_map_words
from keyline.sources.versions import VersionedTable

LINE_SCHEMA = "path string, line_no bigint, value string"
EVENT_SCHEMA = "user_id bigint, ts timestamp_ntz"


def read_line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int = 100, source_format: str = "parquet"
) -> DataFrame:
    """New files under ``source`` (a folder or glob) as a stream of ``(path, line_no, value)``.

    ``parquet`` reads line files that already carry ``path`` and ``line_no``; ``text`` reads raw
    text files, one row per line, with the file's full path as ``path`` and no line number.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_format == "text":
        raw = reader.text(source)
        return raw.select(F.col("_metadata.file_path").alias("path"), F.lit(None).cast("long").alias("line_no"), "value")
    return reader.schema(LINE_SCHEMA).parquet(source)


def _replaced_table(spark: SparkSession, table_dir: str, updated: Callable[[DataFrame, DataFrame | None], DataFrame]):
    """A batch writer: ``updated`` gets the batch's rows and the table before it, and returns the table after it."""
    table = VersionedTable(spark, table_dir)

    def write(batch: DataFrame, number: int) -> None:
        table.write(updated(batch, table.latest(before=number)), number)
        table.drop_replaced()

    return write


def _with_changes(keys: list[str]) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
    """Rows of the batch take the place of the table's rows with the same keys, null keys included."""

    def updated(changes: DataFrame, before: DataFrame | None) -> DataFrame:
        if before is None:
            return changes
        values = F.struct(*[c for c in changes.columns if c not in keys]).alias("_values")
        both = before.select(*keys, values, F.lit(0).alias("_new")).union(changes.select(*keys, values, F.lit(1)))
        return both.groupBy(*keys).agg(F.max_by("_values", "_new").alias("_values")).select(*keys, "_values.*")

    return updated


def _start(
    stream: DataFrame, name: str, checkpoint: str, writer, mode: str, once: bool, state_partitions: int | None = None
) -> StreamingQuery:
    w = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    w = writer(w)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    if state_partitions is None:
        return w.start()
    # the state partition count is fixed when a checkpoint is first created; later restarts
    # read it back from the checkpoint whatever the session says
    conf = stream.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return w.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def _start_counts(
    counts: DataFrame, keys: list[str], name: str, checkpoint: str, table_dir: str, once: bool, state_partitions: int | None
) -> StreamingQuery:
    def writer(w):
        return w.foreachBatch(_replaced_table(counts.sparkSession, table_dir, _with_changes(keys)))

    return _start(counts, name, checkpoint, writer, "update", once, state_partitions)


def current_counts(spark: SparkSession, table_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The output table as its latest finished version has it: one row per key."""
    table = VersionedTable(spark, table_dir).latest()
    if table is None:
        raise FileNotFoundError(f"no finished version in {table_dir}")
    return table.select(*keys, *values)


def start_word_count(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_dir: str,
    pattern: str | None = "in/word*.txt",
    once: bool = True,
    max_files_per_trigger: int = 100,
    state_partitions: int | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Running word counts over lines of files matching ``pattern``; words as in the batch job.

    For raw text files (``source_format="text"``) select the files with the ``source`` glob and
    pass ``pattern=None``.
    """
    lines = read_line_stream(spark, source, max_files_per_trigger, source_format)
    if pattern:
        lines = lines.filter(path_matches("path", pattern))
    counts = flat_map_words(lines, idx=None).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start_counts(counts, ["word"], "word_count", checkpoint, table_dir, once, state_partitions)


def start_url_segment_count(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_dir: str,
    once: bool = True,
    max_files_per_trigger: int = 100,
    state_partitions: int | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Running (course, teacher) line counts; unparseable lines count under a null pair."""
    seg = url_segments("value")
    pairs = read_line_stream(spark, source, max_files_per_trigger, source_format).select(seg["course"].alias("course"), seg["teacher"].alias("teacher"))
    counts = pairs.groupBy("course", "teacher").agg(F.count(F.lit(1)).alias("n"))
    return _start_counts(counts, ["course", "teacher"], "url_segment_count", checkpoint, table_dir, once, state_partitions)


def start_clean_lines(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output_dir: str,
    min_length: int = 5,
    once: bool = True,
    max_files_per_trigger: int = 100,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Append lines longer than ``min_length`` code points to ``output_dir`` (Parquet), each once."""
    kept_lines = read_line_stream(spark, source, max_files_per_trigger, source_format).filter(code_point_length("value") > min_length)
    return _start(kept_lines, "clean_lines", checkpoint, lambda w: w.format("parquet").option("path", output_dir), "append", once)


def start_user_day_count(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_dir: str,
    once: bool = True,
    max_files_per_trigger: int = 100,
    state_partitions: int | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Per user: distinct active days and the latest day, late lines included.

    Valid ``(user_id, day)`` pairs are de-duplicated in state (no watermark: a late day must
    still count), then counted per user.
    """
    valid = with_user_day(read_line_stream(spark, source, max_files_per_trigger, source_format)).filter("valid").select("user_id", "day")
    days = valid.dropDuplicates(["user_id", "day"])
    per_user = days.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_days"), F.max("day").alias("last_day"))
    return _start_counts(per_user, ["user_id"], "user_day_count", checkpoint, table_dir, once, state_partitions)


def start_user_sessions(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_dir: str,
    gap: str = "30 minutes",
    once: bool = True,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Per user: sessions of events with at most ``gap`` between them, from Parquet files with ``user_id, ts``.

    No event comes too late: it lengthens a session of the output table or joins two into one. The table itself is
    the state, so a batch costs one row per session and one per user and ``gap`` of new events.
    """
    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def updated(batch: DataFrame, before: DataFrame | None) -> DataFrame:
        spans = event_spans(batch, "user_id", "ts", gap)
        return merged_sessions(spans if before is None else spans.unionByName(before), "user_id", gap)

    return _start(events, "user_sessions", checkpoint, lambda w: w.foreachBatch(_replaced_table(spark, table_dir, updated)), "append", once)
