"""Prepare a text collection for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the documents that the stage before kept and returns the ones that it keeps, with
the columns of the ``documents`` table. The last stage returns packed sequences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmill.llm.decontaminate import drop_leaks
from gridmill.llm.exact_dedup import drop_copies
from gridmill.llm.language_id import drop_wrong_language, fit_languages
from gridmill.llm.near_dedup import drop_near_duplicates
from gridmill.llm.packing import pack_documents
from gridmill.llm.queries import table, tokenizer_path
from gridmill.session import write_table


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those whose text is clearly in another language than ``lang`` says."""
    return drop_wrong_language(docs, fit_languages(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the one with the largest doc_id."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep one document."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a test item of the ``benchmark`` table."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language_id", keep_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_clean_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), name)
    return docs
