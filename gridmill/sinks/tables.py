"""The stored tables: one catalog database holding the price table and the three lookup tables.

The price table is partitioned by ``Type`` and refreshed one partition at a time with a
dynamic partition overwrite; lookup tables are refreshed in full. Values are never pasted into
SQL text: writes go through the DataFrame writer, and the only SQL statements built here name
tables, whose identifiers are quoted.
"""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridmill.config import DEFAULT_CONFIG, LOOKUP_COLUMNS, STORED_PRICE_COLUMNS, IngestConfig
from gridmill.session import path_exists

PRICES = "prices"
PARTITION_COLUMN = "Type"
# Table name -> columns in declared order.
TABLE_COLUMNS = {PRICES: STORED_PRICE_COLUMNS, **LOOKUP_COLUMNS}


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _string_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def partition_overwrite(spark: SparkSession, mode: str):
    """Overwrite only the partitions present in the written rows ("dynamic") or the whole table
    ("static"), then restore the setting.

    A writer option alone is ignored by ``insertInto`` and would wipe every other partition,
    so the session setting is changed for the duration of the write.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class TableStore:
    """Stored tables of one ingest, in a database whose files live under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None, cfg: IngestConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.cfg = cfg
        self.location = location.rstrip("/")
        # The same location always opens the same database, so a restarted job finds its tables.
        self.database = database or "gridmill_" + hashlib.sha1(self.location.encode()).hexdigest()[:16]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} LOCATION {_string_literal(self.location)}")

    def name(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    # ---------------------------------------------------------------- catalog checks
    def exists(self, table: str) -> bool:
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return True
        return self._register_existing(table)

    def _register_existing(self, table: str) -> bool:
        """Register a table whose files a job of an earlier session left under the location
        (a new session's catalog does not know them); returns whether there was one."""
        path = f"{self.location}/{table}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):  # nothing there, or a write that never finished
            return False
        schema = self.spark.read.format(self.cfg.table_format).load(path).schema if table not in TABLE_COLUMNS else None
        if table in TABLE_COLUMNS:
            # Known tables are all strings; inference would turn a partition value like '01'
            # into a number.
            cols = list(TABLE_COLUMNS[table])
            if table == PRICES:
                cols = [c for c in cols if c != PARTITION_COLUMN] + [PARTITION_COLUMN]
            schema = StructType([StructField(c, StringType()) for c in cols])
        if table == PRICES:
            cols = ", ".join(f"{_quote(f.name)} STRING" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({cols}) USING {self.cfg.table_format} "
                f"PARTITIONED BY ({_quote(PARTITION_COLUMN)}) LOCATION {_string_literal(path)}"
            )
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        else:
            self.spark.catalog.createTable(f"{self.database}.{table}", path=path, source=self.cfg.table_format, schema=schema)
        return True

    def is_empty(self, table: str) -> bool:
        return self.spark.table(self.name(table)).isEmpty()

    # ---------------------------------------------------------------- reads
    def scan(self, table: str) -> DataFrame:
        """All rows in declared column order. A partition value stored for ``''`` reads back
        as NULL, so the partition column is returned as ``''`` there (it is never NULL)."""
        df = self.spark.table(self.name(table))
        cols = []
        for c in TABLE_COLUMNS.get(table, df.columns):
            col = F.col(c).cast("string")
            if table == PRICES and c == PARTITION_COLUMN:
                col = F.coalesce(col, F.lit(""))
            cols.append(col.alias(c))
        return df.select(*cols)

    def totals(self) -> DataFrame:
        """Row count of each stored table that exists: table, Total."""
        parts = [
            self.spark.table(self.name(t)).agg(F.count(F.lit(1)).alias("Total")).select(F.lit(t).alias("table"), "Total")
            for t in TABLE_COLUMNS
            if self.exists(t)
        ]
        if not parts:
            return self.spark.createDataFrame([], "table string, Total bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---------------------------------------------------------------- writes
    def _ordered(self, df: DataFrame, table: str) -> DataFrame:
        cols = TABLE_COLUMNS[table]
        if table == PRICES:
            # Stored layout puts the partition column last.
            cols = [c for c in cols if c != PARTITION_COLUMN] + [PARTITION_COLUMN]
        return df.select(*[F.col(c).cast("string").alias(c) for c in cols])

    def create(self, df: DataFrame, table: str) -> bool:
        """Create ``table`` from ``df`` if it does not exist; returns whether it was created."""
        if self.exists(table):
            return False
        writer = self._ordered(df, table).write.format(self.cfg.table_format).mode("errorifexists")
        if table == PRICES:
            writer = writer.partitionBy(PARTITION_COLUMN)
        writer.saveAsTable(self.name(table))
        return True

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows, matched by column name; creates the table when absent."""
        if not self.create(df, table):
            self._ordered(df, table).write.insertInto(self.name(table), overwrite=False)

    def truncate(self, table: str) -> None:
        """Remove every row and keep the table; one without rows is not touched."""
        if not self.is_empty(table):
            self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def full_refresh(self, df: DataFrame, table: str) -> None:
        """Make ``table`` equal ``df`` exactly, creating it if needed."""
        if not self.create(df, table):
            self._ordered(df, table).write.insertInto(self.name(table), overwrite=True)

    def replace_partitions(self, df: DataFrame, table: str = PRICES) -> None:
        """Replace the partitions present in ``df`` and keep every other partition."""
        if self.create(df, table):
            return
        # The setting must be on the session that runs the write: inside a streaming
        # micro-batch that is the batch's own session, not the one this store was built with.
        with partition_overwrite(self.spark, "dynamic"), partition_overwrite(df.sparkSession, "dynamic"):
            self._ordered(df, table).write.insertInto(self.name(table), overwrite=True)

    def drop_partitions(self, values: DataFrame, table: str = PRICES) -> None:
        """Remove whole partitions whose value is in ``values`` (one string column).

        Other partitions are not touched. Values without a partition are ignored, and ``''`` is
        matched like any other value. Dropping a partition of a table that an earlier session
        left would keep its files, so such a table is rewritten from its remaining rows.
        """
        current = self.scan(table)
        hit = values.select(F.col(values.columns[0]).alias(PARTITION_COLUMN)).distinct()
        if self.spark.catalog.getTable(self.name(table)).tableType == "EXTERNAL":
            keep = current.join(hit, PARTITION_COLUMN, "left_anti")
            staged = _stage(self.spark, keep, f"{self.location}/_staging-{uuid.uuid4().hex[:8]}")
            with partition_overwrite(self.spark, "static"):
                self._ordered(staged, table).write.insertInto(self.name(table), overwrite=True)
            return
        for row in current.select(PARTITION_COLUMN).distinct().join(hit, PARTITION_COLUMN, "left_semi").collect():
            value = _string_literal(row[0]) if row[0] else "null"  # an empty value is stored as the null partition
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({_quote(PARTITION_COLUMN)} = {value})")


def stage_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a batch to SQL under ``name``, replacing any earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(_quote(name))


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so a table can be rewritten from its own rows."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
