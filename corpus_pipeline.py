"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept. All but the last return documents with their columns.
Rows are judged and removed one by one, also if their ids are null or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.decontamination import find_overlap
from tunelens.llm.exact_duplicates import exact_duplicates
from tunelens.llm.near_duplicates import near_duplicates
from tunelens.llm.packing import pack_documents
from tunelens.llm.storage import shared_dir, with_row_keys, without
from tunelens.llm.tokens import default_tokenizer
from tunelens.llm.toxicity import DECISION, fitted_on, score_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = fitted_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter(F.col("toxicity") < DECISION).select(docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents whose texts are equal but for white space."""
    rows = with_row_keys(docs)
    return without(rows, exact_duplicates(rows, key="row_key").filter("NOT kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    rows = with_row_keys(docs)
    return without(rows, near_duplicates(rows, key="row_key").filter("NOT kept"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    rows = with_row_keys(docs)
    return without(rows, find_overlap(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="row_key"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the documents left in sequences of at most 2048 tokens."""
    return pack_documents(docs, default_tokenizer(), kept_words=50_000)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's documents are stored in the session's shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
