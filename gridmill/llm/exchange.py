"""Work on parts of a collection that need answers from each other.

Documents are dealt into parts. A part sends each owner of a key range one compact message, the
owner answers each part, and the part continues with its documents and the answers. A message holds
all of a part's values for that owner, so Spark moves few rows. All steps of one job read the same
shuffled documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "target int, source int, body binary"


def deal(docs: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """``docs`` with a column ``part`` drawn from doc_id, and the number of parts.

    There are as many as the session has shuffle partitions, so that setting bounds a part's size.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.select("doc_id", *columns, F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")), parts


def pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps([np.ascontiguousarray(a) for a in arrays], 5), 1)


def unpack(body: pa.Scalar | bytes) -> list[np.ndarray]:
    return pickle.loads(zstandard.decompress(body if isinstance(body, bytes) else body.as_py()))


def number(column: pa.Array | pa.ChunkedArray) -> int:
    """The part or owner that a group's rows are for; -1 for a group without rows."""
    return column[0].as_py() if len(column) else -1


def to_table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    target, source, body = zip(*rows) if rows else ((), (), ())
    return pa.table({"target": pa.array(target, pa.int32()), "source": pa.array(source, pa.int32()), "body": pa.array(body, pa.binary())})


def by_owner(owners: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each owner with its range in ``owners``, which must be sorted."""
    edges = np.flatnonzero(np.diff(owners, prepend=-1))
    for a, b in zip(edges, [*edges[1:], len(owners)]):
        yield int(owners[a]), slice(int(a), int(b))


def planes(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bytes of 64-bit values, byte by byte, which compresses sorted values well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T


def from_planes(rows: np.ndarray) -> np.ndarray:
    out = np.zeros((rows.shape[1], 8), np.uint8)
    out[:, : len(rows)] = rows.T
    return out.view("<u8").ravel()
