"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes ratios.

Each hashed n-gram that a text holds counts once, multiplied by its log-count ratio between toxic
and other training texts; logistic regression then weighs these features. Only the n-grams that
tell the classes apart best are kept, so a long text with one toxic word is not drowned out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import documents, held_out, id_and_text, labelled_sample, map_batches, ngram_buckets, text_blocks
from keyline.sources.tables import read_table

SIZES = (4, 5)
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """The weight of each n-gram bucket (0: not used), and the constant."""

    weights: np.ndarray
    constant: float
    bits: int

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        total = np.full(len(texts), self.constant)
        for i, buckets in distinct_buckets(texts, self.bits, self.weights != 0):
            total[i] += self.weights[buckets].sum(dtype=np.float64)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def distinct_buckets(texts: list[str | None], bits: int, used: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(index, sorted distinct n-gram buckets) of each text; only ``used`` ones, if given."""
    longest, parts = max(SIZES), {}
    for codes, first, starts, ends in text_blocks([f" {t or ''} ".lower() for t in texts], longest):
        for n in SIZES:
            at = ngram_buckets(codes, n, longest, bits)
            where = np.flatnonzero(used[at]) if used is not None else np.arange(len(at))
            at, lo, hi = at[where], np.searchsorted(where, starts), np.searchsorted(where, ends)
            for i, (a, b) in enumerate(zip(lo.tolist(), hi.tolist(), strict=True), first):
                if a < b:
                    parts.setdefault(i, []).append(np.unique(at[a:b]))
    for i, found in parts.items():
        yield i, np.unique(np.concatenate(found))


def train_toxicity_model(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    bits: int = 18, docs_per_label: int = 3000, features: int = 2000, steps: int = 300,
) -> ToxicityModel:
    """Learn from the texts of ``df`` that ``labels`` (<id_col>, <label_col>) marks 0 or 1.

    Uses the whole texts of about ``docs_per_label`` rows of each label, chosen by a hash of the id;
    n-gram buckets are counted and extracted in Spark. What reaches the caller is bounded by 2^bits
    counts and by docs_per_label x features. With a label missing, every text gets the same score.
    """
    marked = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = labelled_sample(marked, "label", docs_per_label)
    texts = id_and_text(df, id_col, text_col).join(F.broadcast(chosen), "id").select("text", "label")

    def counter():
        def count(batch: dict) -> dict:
            label = np.array(batch["label"])
            counts = np.zeros((2, 1 << bits), np.int64)
            for i, buckets in distinct_buckets(batch["text"], bits):
                counts[label[i], buckets] += 1
            kind, bucket = np.nonzero(counts)
            return {
                "label": [*kind.tolist(), 0, 1],
                "bucket": [*bucket.tolist(), -1, -1],
                "n": [*counts[kind, bucket].tolist(), int((label == 0).sum()), int((label == 1).sum())],
            }

        return count

    table = map_batches(texts, counter, "label int, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    docs = [int(table.loc[(table["bucket"] < 0) & (table["label"] == k), "n"].sum()) for k in (0, 1)]
    if not all(docs):
        return ToxicityModel(np.zeros(1 << bits, np.float32), 50.0 if docs[1] else -50.0, bits)
    counts = np.zeros((2, 1 << bits))
    grams = table[table["bucket"] >= 0]
    counts[grams["label"], grams["bucket"]] = grams["n"]
    ratio = np.log((counts[1] + 0.5) / (docs[1] + 1)) - np.log((counts[0] + 0.5) / (docs[0] + 1))
    # what a bucket says about the label, given in how many texts it occurs
    strength = np.abs(ratio) * np.sqrt(np.minimum(counts.sum(axis=0), min(docs)))
    kept = np.sort(np.argsort(-strength, kind="stable")[:features])
    used = np.zeros(1 << bits, bool)
    used[kept[counts[:, kept].sum(axis=0) > 0]] = True

    def extractor():
        def extract(batch: dict) -> dict:
            found: list[list[int]] = [[] for _ in batch["text"]]
            for i, buckets in distinct_buckets(batch["text"], bits, used):
                found[i] = buckets.tolist()
            return {"label": batch["label"], "buckets": found}

        return extract

    rows = map_batches(texts, extractor, "label int, buckets array<int>").toPandas()
    y = rows["label"].to_numpy(float)
    sizes = rows["buckets"].map(len).to_numpy()
    column = np.concatenate([*rows["buckets"], np.zeros(0, np.int32)]).astype(np.intp)
    del rows
    weights, constant = _fit(sizes, column, ratio, y, steps)
    return ToxicityModel((weights * ratio * used).astype(np.float32), constant, bits)


def _fit(sizes: np.ndarray, column: np.ndarray, ratio: np.ndarray, y: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps with momentum; both labels weigh the same.

    Row i has the features ``column[sum(sizes[:i])]`` and the ``sizes[i] - 1`` after it.
    """
    ends = np.cumsum(sizes)

    def by_row(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return sums[ends] - sums[ends - sizes]

    importance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    rate, penalty = 4 / (1 + (importance * by_row(ratio[column] ** 2)).sum()), 1e-4
    w, speed, constant, pull = np.zeros(len(ratio)), np.zeros(len(ratio)), 0.0, 0.0
    for _ in range(steps):
        z = by_row((ratio * w)[column]) + constant
        error = importance * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y)
        slope = ratio * np.bincount(column, np.repeat(error, sizes), len(ratio))
        speed = 0.9 * speed - rate * (slope + penalty * w)
        pull = 0.9 * pull - rate * error.sum()
        w, constant = w + speed, constant + pull
    return w, float(constant)


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: (<id_col>, score), the probability that its whole text is toxic.

    Null and empty texts are scored as a text without any n-gram of the model.
    """
    rows = id_and_text(df, id_col, text_col)

    def scorer():
        return lambda batch: {"id": batch["id"], "score": model.scores(batch["text"]).tolist()}

    id_type = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, scorer, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity labels to learn from, as (doc_id, toxic): those of documents that are not held out."""
    return read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and 1 where it reaches the threshold."""
    docs = documents(spark, data_dir)
    scores = score_toxicity(docs, train_toxicity_model(docs, known_labels(spark, data_dir)))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))
