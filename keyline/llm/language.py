"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark and brings a table of fixed size to the caller; the
log-probability matrix (buckets x languages) is then sent to every task, which scores its
documents in numpy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import held_out, id_and_text, labelled_sample, map_batches, ngram_buckets, text_blocks
from keyline.sources.tables import read_table

UNKNOWN = "und"
SIZES = (2, 3)
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Languages, and the log probability of each n-gram bucket in each of them."""

    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray
    bits: int

    def scores(self, texts: list[str]) -> np.ndarray:
        """Log likelihood of each text in each language."""
        total = np.tile(self.prior, (len(texts), 1))
        for codes, first, starts, ends in text_blocks([t.lower() for t in texts], max(SIZES)):
            for n in SIZES:
                at = ngram_buckets(codes, n, max(SIZES), self.bits)
                for k, column in enumerate(self.log_probability):
                    sums = np.concatenate([[0.0], np.cumsum(column[at], dtype=np.float64)])
                    total[first : first + len(starts), k] += sums[ends] - sums[starts]
        return total


def train_language_model(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
    bits: int = 16, docs_per_language: int = 3000,
) -> LanguageModel:
    """Learn from the rows with a label: whole texts of about ``docs_per_language`` per language.

    The sample is chosen by a hash of the id. Without any labelled row the model knows no language.
    """
    labelled = df.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    texts = labelled_sample(texts, "label", docs_per_language)

    def counter():
        def count(batch: dict) -> dict:
            out: dict[str, list] = {"label": [], "bucket": [], "n": []}
            for label in sorted(set(batch["label"])):
                own = [t.lower() for t, x in zip(batch["text"], batch["label"], strict=True) if x == label]
                counts = np.zeros(1 << bits, np.int64)
                for codes, *_ in text_blocks(own, max(SIZES)):
                    inside = codes[: len(codes) - max(SIZES) + 1] > 0
                    for n in SIZES:
                        counts += np.bincount(ngram_buckets(codes, n, max(SIZES), bits)[inside], minlength=1 << bits)
                used = np.flatnonzero(counts)
                out["label"] += [label] * (len(used) + 1)
                out["bucket"] += [*used.tolist(), -1]
                out["n"] += [*counts[used].tolist(), len(own)]
            return out

        return count

    counted = map_batches(texts, counter, "label string, bucket int, n long")
    table = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()  # buckets x languages at most
    languages = sorted(table["label"].unique())
    counts = np.ones((len(languages), 1 << bits))
    docs = np.ones(len(languages))
    for k, language in enumerate(languages):
        own = table[table["label"] == language]
        grams = own[own["bucket"] >= 0]
        counts[k, grams["bucket"]] += grams["n"]
        docs[k] = own.loc[own["bucket"] < 0, "n"].sum()
    log_probability = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, np.log(docs / docs.sum()), log_probability, bits)


def identify_language(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: (<id_col>, lang_pred, score), from its whole text.

    ``score`` is the probability of the predicted language. A null text, a text without a letter,
    and any text where the model knows no language are ``und`` with score 0. Ties go to the
    language first by name.
    """
    rows = id_and_text(df, id_col, text_col)

    def scorer():
        def score(batch: dict) -> dict:
            texts = batch["text"]
            known = [i for i, t in enumerate(texts) if t and model.languages and LETTER.search(t)]
            names, values = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                log = model.scores([texts[i] for i in known])
                best = log.argmax(axis=1)
                share = 1 / np.exp(log - log.max(axis=1, keepdims=True)).sum(axis=1)
                for i, b, s in zip(known, best.tolist(), share.tolist(), strict=True):
                    names[i], values[i] = model.languages[b], s
            return {"id": batch["id"], "lang_pred": names, "score": values}

        return score

    id_type = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, scorer, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = train_language_model(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_language(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
