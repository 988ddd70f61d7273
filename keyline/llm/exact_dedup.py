"""Groups of documents with equal text.

Copies are merged in three steps, each comparing the full text: within a task, then within a
salted part of a digest's rows, then over the salts. A text copied into a third of all rows
leaves each task as one row, and its salted parts meet as at most ``salts`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import documents, id_and_text
from keyline.operators.layout import checkpointed

#: Equal texts in DuckDB, over a view named documents.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(content) AS text_sha256
FROM t WINDOW w AS (PARTITION BY content)
"""


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """For each row: (<id_col>, keep_id, group_size, kept, digest).

    ``keep_id`` is the smallest id among the rows of equal text, ``group_size`` their number.
    Null and empty texts are equal. A row that repeats an id counts as a copy and is marked like
    its twin. Rows with a null id take part, and stay only where no row of the group has an id.
    An empty table gives an empty result.
    """
    rows = id_and_text(df, id_col, text_col).select("id", normalised(F.col("text")).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
        .groupBy("digest", "salt", "content")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    texts = (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    # One row per digest, without its text. Only a digest shared by different texts needs them again.
    groups = checkpointed(
        texts.groupBy("digest").agg(
            F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
        )
    )
    members = rows.select("id", "digest").join(groups.filter("texts = 1").drop("texts"), "digest")
    shared = groups.filter("texts > 1").select("digest")
    if not shared.isEmpty():
        by_text = texts.join(shared, "digest", "left_semi")
        members = members.unionByName(rows.join(by_text, ["digest", "content"]).drop("content"))
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return members.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text, and the text's SHA-256."""
    return exact_duplicates(documents(spark, data_dir)).withColumnRenamed("digest", "text_sha256")
