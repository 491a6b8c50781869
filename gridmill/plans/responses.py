"""Reads of whole response tables, independent of any run's manifest.

These give the raw views of what landed: every listing's sheets, every range's grid, every
document's text and records, every error body, every late landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.config import DEFAULT_CONFIG, IngestConfig
from gridmill.functions.csv_text import csv_records
from gridmill.operators.grid import explode_grid
from gridmill.plans.runs import LISTING_SCHEMA, metadata_schema
from gridmill.session import new_work_dir, reuse_or_build
from gridmill.sources.landed import RESPONSE_KEYS, LandedInputs
from gridmill.sources.landing import land_json_lines, read_landed_ranges

ERROR_SCHEMA = "struct<error:struct<code:string>>"
TEXT_SCHEMA = "struct<text:array<array<string>>,error:struct<code:string>>"


def list_sheets(landed: LandedInputs) -> DataFrame:
    """Every landed listing's sheets in workbook order: request_id, item_id, sheet_pos, sheet_name."""
    doc = landed.sheet_listings.select("request_id", "item_id", F.from_json("body", LISTING_SCHEMA).alias("d"))
    ok = doc.where(F.col("d.error").isNull() & F.col("d.value").isNotNull())
    return ok.select("request_id", "item_id", F.posexplode("d.value").alias("sheet_pos", "v")).select(
        "request_id", "item_id", F.col("sheet_pos").cast("int"), F.col("v.name").alias("sheet_name")
    )


def landed_range_grids(landed: LandedInputs) -> DataFrame:
    """Every landed used range (copies once), decoded with number tokens kept verbatim.

    The landing is written once per session while ``sheet_ranges`` is unchanged.
    """
    keys = ["request_id", "item_id", "sheet_name"]

    def land() -> DataFrame:
        path = new_work_dir(landed.spark, "all-ranges")
        land_json_lines(landed.sheet_ranges.select(*keys, "body"), keys, "body", path)
        return read_landed_ranges(landed.spark, path)

    return reuse_or_build(landed.spark, ("all-ranges", landed.data_dir), [landed.path("sheet_ranges")], land)


def read_sheet_values(landed: LandedInputs) -> DataFrame:
    """One row per grid row of every non-error range body: request_id, item_id, sheet_name, row_idx, cells."""
    r = landed_range_grids(landed).where(F.col("b.error").isNull() & F.col("b.values").isNotNull())
    return explode_grid(r.select("request_id", "item_id", "sheet_name", F.col("b.values").alias("grid")))


def read_sheet_text(landed: LandedInputs) -> DataFrame:
    """As ``read_sheet_values`` but from the display-text grid (all strings, decoded on the JVM)."""
    doc = landed.sheet_ranges.select("request_id", "item_id", "sheet_name", F.from_json("body", TEXT_SCHEMA).alias("d"))
    ok = doc.where(F.col("d").isNotNull() & F.col("d.error").isNull() & F.col("d.text").isNotNull())
    return explode_grid(ok.select("request_id", "item_id", "sheet_name", F.col("d.text").alias("grid")))


def resolve_downloads(landed: LandedInputs, cfg: IngestConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each metadata row's download address: request_id, item_id, download_url."""
    m = landed.item_metadata.select("request_id", "item_id", F.from_json("body", metadata_schema(cfg)).alias("m"))
    url = F.col("m").getField(cfg.download_field)
    return m.where(url.isNotNull()).select("request_id", "item_id", url.alias("download_url"))


def decode_documents(landed: LandedInputs) -> DataFrame:
    """Each landed CSV document as strict UTF-8: request_id, item_id, ok, text (NULL unless ok)."""
    raw = F.col("content").cast("string")
    ok = F.is_valid_utf8(raw)
    return landed.csv_files.select("request_id", "item_id", ok.alias("ok"), F.when(ok, raw).alias("text"))


def csv_grid(landed: LandedInputs) -> DataFrame:
    """Records of every valid document: request_id, item_id, row_idx, cells."""
    d = decode_documents(landed).where("ok")
    return explode_grid(d.select("request_id", "item_id", csv_records(F.col("text")).alias("grid")))


def skip_preamble(landed: LandedInputs, n: int = 3) -> DataFrame:
    """CSV records from the header on: request_id, item_id, row_idx, is_header, cells."""
    g = csv_grid(landed).where(F.col("row_idx") >= n)
    return g.select("request_id", "item_id", "row_idx", (F.col("row_idx") == n).alias("is_header"), "cells")


def error_responses(landed: LandedInputs) -> DataFrame:
    """Responses whose body is an error object: source, request_id, item_id, sheet_name, code."""

    def errors(name: str, source: str) -> DataFrame:
        sheet = F.col("sheet_name") if "sheet_name" in RESPONSE_KEYS[name] else F.lit(None).cast("string")
        e = landed.table(name).select("request_id", "item_id", sheet.alias("sheet_name"), F.from_json("body", ERROR_SCHEMA).alias("d"))
        # Copies are removed from the few errors, not from all bodies.
        found = e.where(F.col("d.error").isNotNull()).dropDuplicates(["request_id", "item_id", "sheet_name"])
        return found.select(F.lit(source).alias("source"), "request_id", "item_id", "sheet_name", F.col("d.error.code").alias("code"))

    return errors("item_metadata", "metadata").unionByName(errors("sheet_listings", "listing")).unionByName(errors("sheet_ranges", "range"))


def late_landings(landed: LandedInputs, lag_seconds: int = 3600) -> DataFrame:
    """Responses fetched more than ``lag_seconds`` after their run was requested."""

    def keyed(df: DataFrame, source: str, sheet: bool) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            "request_id",
            "item_id",
            (F.col("sheet_name") if sheet else F.lit(None).cast("string")).alias("sheet_name"),
            "fetched_at",
        )

    allr = (
        keyed(landed.item_metadata, "metadata", False)
        .unionByName(keyed(landed.sheet_listings, "listing", False))
        .unionByName(keyed(landed.sheet_ranges, "range", True))
        .unionByName(keyed(landed.csv_files, "csv", False))
    )
    runs = landed.runs.select("request_id", "requested_at")
    micros = F.unix_micros("fetched_at") - F.unix_micros("requested_at")
    j = allr.join(runs, "request_id")
    return j.where(micros > F.lit(lag_seconds * 1_000_000)).select(
        "source", "request_id", "item_id", "sheet_name", F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")
    )
