"""Exact deduplication that stays even when one text makes up much of a collection.

Texts are compared in full, in three steps. Copies inside one task merge before any shuffle. Each
digest's groups then merge across tasks; a digest with very many rows is salted, so several tasks
share it. Last, the winners of the salts merge. Everything is DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.session import write_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: No more digests than this are ever salted, which bounds the salted list that every task gets.
MOST_SALTED = 50_000


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def exact_groups(docs: DataFrame, rows_per_salt: int = 1_000) -> DataFrame:
    """Group documents of equal normalised text and choose the row that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, keep_id (the group's largest doc_id), group_size, kept, text_sha256. Of rows with
    the same doc_id and text, one is kept. A null doc_id counts as the smallest. An empty table
    gives an empty result.

    ``rows_per_salt``: a digest with more rows is dealt over several tasks.
    """
    keyed = docs.select("doc_id", normalised(F.col("text")).alias("content")).withColumn("digest", F.sha2("content", 256))
    per_salt = max(rows_per_salt, docs.count() // MOST_SALTED)
    hot = (
        keyed.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > per_salt)
        .select("digest", F.ceil(F.col("n") / per_salt).alias("salts"))
    )
    # At most MOST_SALTED digests have more than ``per_salt`` rows, so this broadcast is bounded.
    salted = keyed.join(F.broadcast(hot), "digest", "left").withColumn(
        # By task: the copies that one task reads share a salt and merge before the shuffle.
        "salt",
        F.coalesce(F.pmod(F.spark_partition_id(), F.col("salts")), F.lit(0)),
    )
    merged = salted.groupBy("digest", "salt", "content").agg(
        F.sort_array(F.collect_list(F.struct("doc_id")), asc=False).alias("rows"), F.max(F.col("salts").isNotNull()).alias("is_salted")
    )
    groups = write_table(
        merged.select("digest", "salt", "rows", "is_salted", F.when(F.col("is_salted"), F.col("content")).alias("content")), "exact-groups"
    )
    best = F.struct(F.col("rows")[0]["doc_id"].alias("keep_id"), F.col("salt").alias("keep_salt"))
    winners = (
        groups.where("is_salted")
        .groupBy("digest", "content")
        .agg(F.max(best).alias("best"), F.sum(F.size("rows")).alias("total"))
        .withColumnRenamed("content", "winner_content")
        .withColumnRenamed("digest", "winner_digest")
    )
    same = (F.col("digest") == F.col("winner_digest")) & (F.col("content") == F.col("winner_content"))
    return (
        groups.join(winners, same, "left")
        .select(
            F.posexplode("rows").alias("at", "row"),
            F.coalesce("best", best).alias("best"),
            F.coalesce("total", F.size("rows")).cast("long").alias("group_size"),
            "salt",
            "digest",
        )
        .select(
            F.col("row.doc_id").alias("doc_id"),
            F.col("best.keep_id").alias("keep_id"),
            "group_size",
            ((F.col("at") == 0) & (F.col("salt") == F.col("best.keep_salt"))).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that exact deduplication keeps, with all their columns, whatever these are called."""
    mark = uuid.uuid4().hex  # no column of the table has this in its name
    kept = exact_groups(docs).where("kept").select(F.col("doc_id").alias(f"id_{mark}"), F.col("text_sha256").alias(f"kept_{mark}"))
    found = docs.withColumn(f"digest_{mark}", F.sha2(normalised(F.col("text")), 256))
    same = F.col(f"digest_{mark}").eqNullSafe(F.col(f"kept_{mark}")) & F.col("doc_id").eqNullSafe(F.col(f"id_{mark}"))
    # Rows equal in both are copies of the row that stays.
    return found.join(kept, same, "left_semi").dropDuplicates(["doc_id", f"digest_{mark}"]).drop(f"digest_{mark}")
