"""Importance resampling: draw the documents whose words are distributed most like a target corpus.

Each feature (a run of words) falls into a hash bucket. A bucket gains by how much more often the target
uses it than the documents do; a document's weight is the mean gain of its features. Noise that depends
on the document alone turns the highest weights into a random draw.

Ranks come from parallel sorting by regular sampling. The scores are stored in locally sorted runs. Every
so manieth row of each run is a sample, and every so manieth sample a splitter. The rows between two
splitters are exchanged into one segment and sorted there; the sizes of the segments before give the rank.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from itertools import accumulate
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.common import documents, id_and_text, map_batches, stored
from keyline.sources.tables import read_table

BLOCK_BYTES = 1 << 21
#: Words are runs of ASCII letters and digits and of anything outside ASCII.
IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
LONG_WORD = 64
SAMPLES = 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC = _crc_table()


def crc32_after(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 checksums ``crc`` carried on over ``lengths[i]`` bytes from ``starts[i]``, for all ``i`` at once."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, state = starts[order], lengths[order], ~crc[order]
    long = int(np.searchsorted(-lengths, -LONG_WORD))
    for i in range(long):
        state[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]], int(~state[i])) ^ 0xFFFFFFFF
    for k in range(int(lengths[long]) if long < len(lengths) else 0):
        rest = slice(long, int(np.searchsorted(-lengths, -k)))
        state[rest] = CRC[(state[rest] ^ data[starts[rest] + k]) & 255] ^ state[rest] >> 8
    out = np.empty_like(crc)
    out[order] = ~state
    return out


def feature_buckets(texts: list[str | None], longest: int, buckets: int) -> list[tuple[int, np.ndarray]]:
    """(number of words, bucket of each feature) for each text; features are runs of 1 to ``longest`` words."""
    out, group, size = [], [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
        if group and size + len(data) > BLOCK_BYTES:
            out += _buckets(group, longest, buckets)
            group, size = [], 0
        group.append(data)
        size += len(data)
    return out + (_buckets(group, longest, buckets) if group else [])


def _buckets(group: list[bytes], longest: int, buckets: int) -> list[tuple[int, np.ndarray]]:
    data = np.frombuffer(b" ".join([*group, b""]), np.uint8)
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in group)]))
    text = np.repeat(np.arange(len(group)), np.diff(bounds))
    crc, found, owner = np.zeros(len(starts), np.uint32), [], []
    for n in range(longest):
        last = np.arange(n, len(starts))  # the last word of each run that starts n words before
        if n:
            within = text[last] == text[last - n]
            last, crc = last[within], crc[: len(last)][within]
            crc = crc32_after(crc, np.full(1, 32, np.uint8), np.zeros(len(last), int), np.ones(len(last), int))
        crc = crc32_after(crc, data, starts[last], lengths[last])
        found.append(crc % np.uint32(buckets))
        owner.append(text[last - n])
        if n + 1 < longest:  # runs by their first word, for the next word
            whole = np.zeros(len(starts), np.uint32)
            whole[last - n] = crc
            crc = whole
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    parts = np.split(np.concatenate(found)[order], np.cumsum(np.bincount(owners, minlength=len(group)))[:-1])
    return list(zip(np.diff(bounds).tolist(), parts, strict=True))


def bucket_counts(df: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in feature_buckets(batch.column(0).to_pylist(), longest, buckets):
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array(counts[used], pa.int64())})

    total = np.zeros(buckets, np.int64)
    for row in df.select(text_col).mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target uses a bucket, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([floor(1000 * log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def sampling_scores(df: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """For each row of (id, text): (id, n_words, n_features, weight, score)."""

    def scorer():
        def score(batch: dict) -> dict:
            found = feature_buckets(batch["text"], longest, len(gains))
            weights = [int(gains[b].sum()) // len(b) if len(b) else 0 for _, b in found]
            noise = [int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) for i in batch["id"].to_pylist()]
            scores = [w + floor(-1000 * log(-log((h + 0.5) / (1 << 32)))) for w, h in zip(weights, noise, strict=True)]
            return {"id": batch["id"], "n_words": [n for n, _ in found], "n_features": [len(b) for _, b in found], "weight": weights, "score": scores}

        return score

    id_type = df.schema["id"].dataType.simpleString()
    return map_batches(df, scorer, f"id {id_type}, n_words long, n_features long, weight long, score long")


def sort_keys(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Sixteen bytes for each row that sort as descending scores and, among equal ones, ascending ids."""
    high = np.uint64(1 << 63)
    pair = np.stack([~(scores.astype(np.int64).view(np.uint64) ^ high), ids.astype(np.int64).view(np.uint64) ^ high], 1)
    return np.ascontiguousarray(pair.astype(">u8")).view("S16").ravel()


def highest_ranks(runs: DataFrame, most: int, rows: int, segments: int) -> DataFrame:
    """``runs`` with a ``rank`` from 1 for the ``most`` highest scores, null for the others.

    ``runs`` has a score and an id, is stored, and sorted within its files by both; ``rows`` is about its size.
    Segments behind the last rank are counted, but not exchanged.
    """

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        ids = batch.column("id").cast(pa.int64()).fill_null(-(1 << 63))
        return sort_keys(batch.column("score").to_numpy(), ids.to_numpy())

    step = max(1, rows // (segments * SAMPLES))

    def samples(batches):
        seen = 0
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys(batch)[-seen % step :: step].tolist(), pa.binary())})
            seen += len(batch)

    # segments x SAMPLES of them, and one more for each file at most
    regular = sorted(bytes(row["key"]).ljust(16, b"\0") for row in runs.select("id", "score").mapInArrow(samples, "key binary").collect())
    splitters = np.array(regular[SAMPLES::SAMPLES], "S16")
    schema = runs.select("*", F.lit(0).alias("segment")).schema

    def placed(batches):
        for batch in batches:
            segment = np.searchsorted(splitters, keys(batch), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int32())], names=[*batch.schema.names, "segment"])

    parts = runs.mapInArrow(placed, schema)
    sizes = dict(parts.groupBy("segment").agg(F.count(F.lit(1))).collect())  # one row per segment
    counts = [sizes.get(s, 0) for s in range(len(splitters) + 1)]
    before = [0, *accumulate(counts)]
    last = bisect_left(before, most)
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "id"))
    rank = place + F.element_at(F.lit(before[: last + 1]), F.col("segment") + 1)
    ranked = parts.filter(F.col("segment") < last).withColumn("rank", rank.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return ranked.unionByName(parts.filter(F.col("segment") >= last).withColumn("rank", F.lit(None).cast("long"))).drop("segment")


def resample(
    df: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the texts with at least ``least_words`` words so that they resemble ``target``.

    Returns (<id_col>, n_features, weight, score, rank) for every row; ``rank`` is null for rows that are not
    drawn. Ids are integers; equal scores are ranked by id, and rows that repeat an id in any order. A null
    text has no features and weight 0. ``target`` needs a column ``text``; without texts every bucket
    gains the same. An empty table gives an empty result.
    """
    rows = id_and_text(df, id_col, text_col)
    gains = bucket_gains(bucket_counts(rows, "text", longest, buckets), bucket_counts(target, "text", longest, buckets))
    scores = sampling_scores(rows, gains, longest, seed)
    runs = stored(scores.sortWithinPartitions(F.desc("score"), "id"), "sampling-scores")
    enough = runs.filter(F.col("n_words") >= least_words)
    n = enough.count()
    segments = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = highest_ranks(enough, percent * n // 100, n, segments)
    short = runs.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to use words as the benchmark's texts do."""
    target = read_table(spark, data_dir, "benchmark", ["text"])
    return resample(documents(spark, data_dir), target, percent=10, longest=1, seed=2024)
