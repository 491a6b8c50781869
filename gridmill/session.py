"""Session helpers: the shared work folder and materialisation of intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_SUBDIR = "gridmill"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, which a cluster points at shared storage.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context). A local session that
    names none gets one under its warehouse directory; on a cluster that is an error, since tasks
    could not read what others wrote.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's tables, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Executors lost after this point do not force a recomputation of upstream stages.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared work area and read it back.

    Like a checkpoint this cuts the lineage, and readers get column pruning: a job that needs
    only a few small columns of a wide table does not read the rest.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


# Tables derived from landed inputs, reused within a session while those inputs are unchanged.
# Least recently used first; the oldest entries are released beyond ``MAX_PREPARED``.
_PREPARED: dict[tuple, tuple[tuple, DataFrame]] = {}
MAX_PREPARED = 32


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of a folder's entries; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    entries = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return [entry.getPath().getName() for entry in entries]


def input_listing(spark: SparkSession, paths: list[str]) -> tuple:
    """A fingerprint of the files behind the given Parquet inputs: for each input, their number and a
    hash over their paths, sizes and modification times. It changes when a file is added, removed or
    overwritten. Executors list and hash; no file is opened."""
    files = lambda p: spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
    mark = F.expr("bit_xor(xxhash64(path, length, modificationTime))")
    return tuple(tuple(files(p).agg(F.count(F.lit(1)), mark).first()) for p in paths)


def reuse_or_build(spark: SparkSession, key: tuple, paths: list[str], build, listing: tuple | None = None) -> DataFrame:
    """Return the table ``build()`` wrote earlier in this session for ``key`` if the input
    files are the same; otherwise build (and remember) it."""
    listing = listing if listing is not None else input_listing(spark, paths)
    full_key = (id(spark.sparkContext), spark.sparkContext.applicationId) + key
    hit = _PREPARED.pop(full_key, None)
    if hit is not None and hit[0] == listing:
        _PREPARED[full_key] = hit
        return hit[1]
    if hit is not None:
        hit[1].unpersist()
    table = build()
    _PREPARED[full_key] = (listing, table)
    while len(_PREPARED) > MAX_PREPARED:
        _, old = _PREPARED.pop(next(iter(_PREPARED)))
        old.unpersist()
    return table
