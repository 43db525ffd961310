"""Exact duplicates: texts that are equal once white space is deleted.

Copies are spread very unevenly: a few texts can make up a third of a corpus.
A Misra-Gries pass over the digests finds every frequent text. Their winners
are a bounded table that is broadcast, so their rows are settled where they
are read; only rows of the remaining texts are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.storage import checkpointed

#: ASCII white space, which does not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256, as lowercase hex, of a text without its white space; null is empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _winner(over: Window | None = None) -> tuple[Column, Column]:
    longest, size = F.max(F.struct("n_chars", -F.col("doc_id"))), F.count(F.lit(1))
    if over is not None:
        longest, size = longest.over(over), size.over(over)
    return -longest["col2"], size


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", support: float = 0.001) -> DataFrame:
    """One row per document with the document that stands for its text.

    Of equal texts the one with most characters stays, then the smallest id.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Null and blank texts are equal to the empty text. Rows
    that share an id count as one document: they are kept or dropped together.
    Null ids lose to any other. Other columns are ignored.

    ``support``: texts with at least this share of all rows are settled by
    broadcast; at most ``1 / support`` texts can reach it.
    """
    digests = checkpointed(docs.select(
        F.col(key).alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"),
        text_digest(F.col(text)).alias("text_sha256"),
    ))
    frequent = digests.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    keep_id, size = _winner()
    winners = (
        digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(keep_id.alias("keep_id"), size.alias("group_size"))
    )
    settled = digests.join(F.broadcast(winners), "text_sha256")
    keep_id, size = _winner(Window.partitionBy("text_sha256"))
    others = (
        digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
        .withColumns({"keep_id": keep_id, "group_size": size})
    )
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


DUPLICATE_TEXTS_SQL = """
WITH d AS (
    SELECT doc_id, coalesce(text, '') AS text, translate(coalesce(text, ''), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY bare ORDER BY length(text) DESC, doc_id) AS kept,
       sha256(bare) AS text_sha256
FROM d
"""
