"""The operators applied to whole tables, each as a function of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.decontaminate import find_leaks
from gridmill.llm.exact_dedup import exact_groups
from gridmill.llm.language_id import fit_languages, id_remainder, identify_languages
from gridmill.llm.language_model import score_texts
from gridmill.llm.merkle import build_manifest, fold_path, hex_text, path_digest
from gridmill.llm.near_dedup import near_duplicate_groups
from gridmill.llm.packing import pack_documents
from gridmill.llm.periodic_runs import collapse_runs
from gridmill.llm.quality import fit_quality, score_quality, word_vectors
from gridmill.llm.substring_dedup import remove_repeats
from gridmill.llm.token_counts import count_tokens
from gridmill.llm.url_filter import judge_urls

#: Host, path and verdict of each URL rule.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

QUALITY_THRESHOLD = 0.3

#: Texts of more tokens don't fit a training sequence.
TOKEN_LIMIT = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier document has too."""
    return remove_repeats(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays; texts are equal if they differ in the case of A-Z at most."""
    return exact_groups(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a test item of the benchmark, with the item and the alignment score."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the URL rule that fits it best and the verdict."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one that stays."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels; the rest measures accuracy."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    vectors = word_vectors(docs)
    network = fit_quality(docs, table(spark, folder, "labels").where(~held_out), vectors)
    scores = score_quality(docs, vectors, network)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents; the rest measures accuracy."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of the documents; the rest measures the fit."""
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scores = score_texts(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[2:])


def checked_rows(docs: DataFrame) -> DataFrame:
    """Every document with its digests in the dataset's manifest, and whether the text in the column
    ``received_text`` still leads to the manifest's root."""
    rows = build_manifest(docs, {"text": F.col("received_text")})
    folded = fold_path(F.col("received_leaf"), F.col("path"))
    digests = [hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")]
    rows = rows.select("doc_id", *digests, path_digest(F.col("path")).alias("proof_sha256"), hex_text(folded).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds a training sequence."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def run_summaries(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the longest one, and digests of all runs and of the
    text without the repeats."""
    # Ties go to the smallest start, then to the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
