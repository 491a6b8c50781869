"""Fetching documents from a document service, in parallel and resumably.

The caller supplies ``opener(document) -> bytes``, which owns credentials, retries and the client.
``document`` has the keys of ``DOCUMENT_KEYS``; None means that the service has no such document. It runs
inside Spark tasks. Documents land in batches, each a Parquet folder that counts once its write has
finished. So the finished batches are the record of what has landed: a call that was stopped loses one
batch at most, and the next call fetches only what is missing.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.config import DEFAULT_CONFIG, IngestConfig
from gridmill.session import folder_names, path_exists, write_table

DOCUMENT_KEYS = ("request_id", "item_id", "kind", "sheet_name", "location")
LANDED_SCHEMA = (
    "request_id bigint, item_id string, kind string, sheet_name string, location string, "
    "n_bytes bigint, sha256 string, error string, body binary"
)

#: A task hands its documents on when they have so many bytes together. Landed files have row groups of
#: this size too, so neither their writers nor their readers hold more.
FLUSH_BYTES = 8 << 20


def _same(a: DataFrame, b: DataFrame) -> object:
    """A join condition on all keys; a missing sheet name equals a missing one."""
    condition = F.lit(True)
    for key in DOCUMENT_KEYS:
        condition = condition & a[key].eqNullSafe(b[key])
    return condition


class DocumentLanding:
    """Documents landed under ``folder``, which later calls continue."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _rows(self) -> DataFrame:
        batches = [f"{self.folder}/{name}" for name in folder_names(self.spark, self.folder)]
        finished = [b for b in batches if path_exists(self.spark, f"{b}/_SUCCESS")]
        return self.spark.read.schema(LANDED_SCHEMA).parquet(*finished) if finished else self.spark.createDataFrame([], LANDED_SCHEMA)

    def documents(self) -> DataFrame:
        """Everything that has landed, with exact bytes in ``body``."""
        return self._rows().where("body is not null").drop("error")

    def failures(self) -> DataFrame:
        """Documents that could not be fetched so far, with the error of each attempt."""
        rows = self._rows().where("body is null").select(*DOCUMENT_KEYS, "error")
        landed = self.documents().select(*DOCUMENT_KEYS)
        return rows.join(landed, _same(rows, landed), "left_anti")

    def fetch(self, wanted: DataFrame, opener: Callable[[dict], bytes | None], per_batch: int = 100_000, partitions: int | None = None) -> None:
        """Land the documents of ``wanted`` (columns ``DOCUMENT_KEYS``) that haven't landed yet.

        ``per_batch``: about so many documents become part of the record together. A document whose
        opener fails is recorded with its error and tried again by the next call.
        """

        def open_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kinds = pa.schema([(c, pa.int64() if c in ("request_id", "n_bytes") else pa.string()) for c in (*DOCUMENT_KEYS, "n_bytes", "sha256", "error")])
            kinds = kinds.append(pa.field("body", pa.binary()))
            rows, size = [], 0
            for document in (d for batch in batches for d in batch.to_pylist()):
                try:
                    body, error = opener(document), None
                except Exception as problem:  # one unreachable document doesn't stop the others
                    body, error = None, f"{type(problem).__name__}: {problem}"
                if body is None and error is None:
                    continue
                found = {"n_bytes": len(body), "sha256": hashlib.sha256(body).hexdigest()} if body is not None else {}
                rows.append({**document, **found, "error": error, "body": body})
                size += len(body or b"")
                if size >= FLUSH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)

        landed = self.documents().select(*DOCUMENT_KEYS)
        wanted = wanted.select(*DOCUMENT_KEYS).distinct()
        missing = write_table(wanted.join(landed, _same(wanted, landed), "left_anti"), "missing-documents")
        batches = math.ceil(missing.count() / per_batch)
        tasks = partitions or self.spark.sparkContext.defaultParallelism
        for batch in range(batches):
            part = missing.where(F.pmod(F.xxhash64(*DOCUMENT_KEYS), F.lit(batches)) == batch).repartition(tasks, "request_id", "item_id")
            part = part.sortWithinPartitions("request_id", "item_id")  # an opener meets the documents of a run together
            rows = part.mapInArrow(open_all, LANDED_SCHEMA)
            # The marker that Spark writes last makes the batch count.
            written = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            written.option("parquet.block.size", FLUSH_BYTES).parquet(f"{self.folder}/batch-{uuid.uuid4().hex}")


def named_documents(landed: DataFrame, cfg: IngestConfig = DEFAULT_CONFIG) -> DataFrame:
    """The documents that landed first responses name: each sheet of a listing and the content behind item metadata.

    Responses that are errors name nothing.
    """
    text = F.col("body").cast("string")
    sheets = landed.where("kind = 'listing'").select("request_id", "item_id", F.from_json(text, "struct<value:array<struct<name:string>>,error:struct<code:string>>").alias("d"))
    sheets = sheets.where("d.error is null").select("request_id", "item_id", F.explode("d.value.name").alias("sheet_name"))
    address = F.concat(F.lit(f"{cfg.service_base}/items/"), "item_id", F.lit("/workbook/worksheets/"), "sheet_name", F.lit("/usedRange/"))
    sheets = sheets.select("request_id", "item_id", F.lit("sheet").alias("kind"), "sheet_name", address.alias("location"))
    url = F.from_json(text, f"struct<`{cfg.download_field}`:string>")[cfg.download_field]
    contents = landed.where("kind = 'metadata'").select(
        "request_id", "item_id", F.lit("content").alias("kind"), F.lit(None).cast("string").alias("sheet_name"), url.alias("location")
    )
    return sheets.unionByName(contents.where("location is not null")).distinct()


def fetch_run_documents(first: DataFrame, opener: Callable[[dict], bytes | None], folder: str, per_batch: int = 100_000) -> DataFrame:
    """Land every document that runs need under ``folder``: first responses, then the documents that these name.

    ``first``: request_id, item_id, kind and location of the first responses. Called again with the same
    folder, it fetches only what is missing. Returns a row for every needed document with n_bytes and
    sha256, both null if it never landed.
    """
    landing = DocumentLanding(first.sparkSession, folder)
    first = first.select("request_id", "item_id", "kind", F.lit(None).cast("string").alias("sheet_name"), "location")
    landing.fetch(first, opener, per_batch)
    named = named_documents(landing.documents())
    landing.fetch(named, opener, per_batch)
    needed, landed = first.unionByName(named), landing.documents().select(*DOCUMENT_KEYS, "n_bytes", "sha256")
    return needed.join(landed, _same(needed, landed), "left").select(*[needed[c] for c in DOCUMENT_KEYS], "n_bytes", "sha256")
