"""Pack tokenised documents into fixed-length training sequences with little padding.

Only the histogram of piece lengths matters, and it has at most one entry per length. Patterns of up
to three lengths that fill a sequence exactly are enumerated, and non-negative least squares fits
how often each should be used. The fit is rounded, and what it leaves over is packed largest first,
each gap taking the longest pieces that fit. The plan's size is bounded by the sequence length; Spark
then places every piece by its rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.llm.encoders import load_encoder
from gridmill.session import write_table

def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut longer ones into pieces of ``length``.

    The first piece takes the remainder, so all others are full. Returns doc_id, piece, start, length,
    ids_crc32 and, on request, ids; also task and rank: the piece's number among the pieces of its length
    that the same task made. Null text counts as empty and gives one piece with only ``end_id``.
    Texts are tokenised whole, however long.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # workers are reused and keep what earlier steps freed
        encode = load_encoder(tokenizer).ids
        task = TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in batches:
            doc, rows = batch.column(0), []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.array([end_id], "<u4"))
                edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), seen[b - a], ids[a:b] if with_ids else None))
                    seen[b - a] += 1
            if not rows:
                continue
            at, piece, start, size, crc, rank, ids = zip(*rows)
            columns = [doc.take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64())]
            columns += [pa.array(crc, pa.int64()), pa.array([task] * len(at), pa.int32()), pa.array(np.array(rank), pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fit_patterns(counts: np.ndarray, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of one to three lengths that fill a sequence, and how often to use each.

    ``counts[n]``: pieces of length n; the last entry is for full sequences. Minimises the squared
    difference between the lengths that the patterns use and those there are, with no negative use,
    by multiplicative updates.
    """
    full = len(counts) - 1
    one, two = np.meshgrid(np.arange(full + 1), np.arange(full + 1), indexing="ij")
    three = full - one - two
    pick = (one <= two) & (two <= three)
    patterns = np.stack([one[pick], two[pick], three[pick]], 1)  # length 0: no piece
    there = counts.astype(float)
    there[0] = np.inf
    patterns = patterns[(there[patterns] > 0).all(1)]
    there[0] = 0
    real = patterns > 0
    wanted = (there[patterns] * real).sum(1)
    use = wanted / np.maximum(1, real.sum(1)) / max(1, full // 2)
    for _ in range(steps if len(patterns) else 0):
        made = np.bincount(patterns.ravel(), np.repeat(use, 3), full + 1)
        made[0] = 0
        use *= wanted / np.maximum((made[patterns] * real).sum(1), 1e-12)
    return patterns, use


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns, as pieces by length, with how many sequences each fills; every piece is used once."""
    full, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []

    def take(pattern: dict[int, int], most: int) -> None:
        if (n := min(most, *(int(left[k]) // m for k, m in pattern.items()))) > 0:
            for k, m in pattern.items():
                left[k] -= n * m
            plan.append((pattern, n))

    patterns, use = fit_patterns(counts)
    for i in np.argsort(-use, kind="stable"):
        if use[i] < 0.5:
            break
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        take(dict(zip(lengths.tolist(), times.tolist())), round(use[i]))
    while left[1:].any():
        pattern: dict[int, int] = {}
        room = full
        for k in np.flatnonzero(left)[::-1].tolist():
            if k and k <= room:
                pattern[k] = min(room // k, int(left[k]))
                room -= k * pattern[k]
        take(pattern, int(left.max()))
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Place the pieces of all documents in sequences of at most ``length`` tokens.

    Returns the columns of ``token_pieces`` without task and rank, plus sequence_id and offset.
    Pieces follow each other in a sequence without gaps. Every row of ``docs`` is packed, also rows
    that repeat a doc_id; an empty table gives an empty result.
    """
    pieces = write_table(token_pieces(docs, tokenizer, length, end_id, with_ids), "pieces")
    cells = write_table(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = np.zeros(length + 1, np.int64)
    for row in cells.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length at most
        counts[row["length"]] = row["n"]
    slots, used, sequence = [], np.zeros(length + 1, np.int64), 0
    for pattern, times in plan_sequences(counts):
        offset = 0
        for k, m in pattern.items():
            slots.append((k, used[k], m, sequence, offset))
            used[k] += m * times
            offset += k * m
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, times, sequence, offset = shared.value.T
        keys = (size << 48) + first
        for batch in batches:
            rank, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("rank", "length"))
            at = np.searchsorted(keys, (n << 48) + rank, "right") - 1
            nth = rank - first[at]
            columns = [c for c in batch.schema.names if c != "rank"]
            arrays = [*(batch.column(c) for c in columns), pa.array(sequence[at] + nth // times[at]), pa.array(offset[at] + nth % times[at] * n)]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = cells.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("base"))
    columns = [c for c in pieces.columns if c not in ("task", "rank")]
    kinds = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.select(*columns, "rank").mapInArrow(place, f"{kinds}, sequence_id long, offset long")
