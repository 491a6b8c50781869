"""Landed inputs of an ingest, read as DataFrames.

A landing step saves every document-service response as fetched. About one percent of
responses land twice; copies agree on their key columns, so each response table is reduced
to one row per key before any grid is built. Only the key and the columns a job uses are
read, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.session import reuse_or_build, write_table

# Key columns that identify one landed response in each response table.
RESPONSE_KEYS = {
    "item_metadata": ("request_id", "item_id"),
    "sheet_listings": ("request_id", "item_id"),
    "sheet_ranges": ("request_id", "item_id", "sheet_name"),
    "csv_files": ("request_id", "item_id"),
}

RESPONSE_TABLES = tuple(RESPONSE_KEYS)
#: Responses that hold whole documents. Their copies are found by key and place, so no document is sorted.
DOCUMENT_TABLES = ("sheet_ranges", "csv_files")
STORED_TABLES = ("price_store", "trader_store", "exclusion_store")


class LandedInputs:
    """The run requests, the four response tables and the stored tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, runs: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        # A subset of run requests (for example one micro-batch of a stream) may replace the
        # full table; the response and stored tables are always read whole.
        self._runs = runs

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def runs(self) -> DataFrame:
        return self._runs if self._runs is not None else self.table("run_requests")

    def responses(self, name: str) -> DataFrame:
        """One row per landed response: identical landed copies count once."""
        keys = list(RESPONSE_KEYS[name])
        if name not in DOCUMENT_TABLES:
            return self.table(name).dropDuplicates(keys)
        place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
        rows = self.table(name).withColumns(place)

        def find_copies() -> DataFrame:
            order = F.row_number().over(Window.partitionBy(*keys).orderBy(*place))
            return write_table(rows.select(*keys, *place).withColumn("copy", order).where("copy > 1").select(*place), f"{name}-copies")

        copies = reuse_or_build(self.spark, ("copies", name, self.data_dir), [self.path(name)], find_copies)
        return rows.join(copies, list(place), "left_anti").drop(*place)

    @cached_property
    def item_metadata(self) -> DataFrame:
        return self.responses("item_metadata")

    @cached_property
    def sheet_listings(self) -> DataFrame:
        return self.responses("sheet_listings")

    @cached_property
    def sheet_ranges(self) -> DataFrame:
        return self.responses("sheet_ranges")

    @cached_property
    def csv_files(self) -> DataFrame:
        return self.responses("csv_files")

    @cached_property
    def price_store(self) -> DataFrame:
        return self.table("price_store")

    @cached_property
    def trader_store(self) -> DataFrame:
        return self.table("trader_store")

    @cached_property
    def exclusion_store(self) -> DataFrame:
        return self.table("exclusion_store")
