"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import stored
from keyline.llm.exact_dedup import exact_duplicates
from keyline.llm.packing import pack_documents
from keyline.llm.personal_data import mask_personal_data
from keyline.llm.shingle_join import near_duplicate_groups
from keyline.llm.toxicity import THRESHOLD, known_labels, score_toxicity, train_toxicity_model
from keyline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    model = train_toxicity_model(docs, known_labels(spark, data_dir))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return score_toxicity(whole, model, "doc").filter(F.col("score") < THRESHOLD).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text, keep the one with the smallest id."""
    return _only(docs, exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share most of their word shingles, keep the one with the smallest id."""
    groups = near_duplicate_groups(docs)
    return _only(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens into sequences of 1024; the vocabulary lies in ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    ids = chosen.select(F.col("doc_id").alias("_kept"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
