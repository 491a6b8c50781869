"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

The folder holds one Parquet table per input (``run_requests``, ``item_metadata``,
``sheet_listings``, ``sheet_ranges``, ``csv_files``, ``price_store``, ``trader_store``,
``exclusion_store``). Jobs that write tables write them into a fresh folder under the
session's checkpoint directory (``spark.checkpoint.dir``) and return the tables read back.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.config import LOOKUP_COLUMNS, PRICE_COLUMNS, STORED_PRICE_COLUMNS
from gridmill.functions.names import capitalize_first, csv_raw_type, request_location, workbook_raw_type
from gridmill.operators import manifest as mf
from gridmill.operators.grid import blanks_filled, explode_grid, header_record, is_blank, pad_to, strip_spaces
from gridmill.plans import responses as rs
from gridmill.plans.runs import RunPlan, order_key
from gridmill.plans.state import FinalState, Ingest
from gridmill.session import materialize, new_work_dir, write_table
from gridmill.sinks.tables import PRICES, TableStore
from gridmill.sinks.versions import VersionedStore
from gridmill.sources.landed import LandedInputs

LOG = logging.getLogger("gridmill")


def _plan(spark: SparkSession, data_dir: str) -> RunPlan:
    return RunPlan(LandedInputs(spark, data_dir))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


# ====================================================================== whole ingest
def run_ingest(
    spark: SparkSession, data_dir: str, block_unit: str | None = None, location: str | None = None, runs: DataFrame | None = None
) -> tuple[VersionedStore, DataFrame]:
    """Apply runs in order to the stored tables; returns the store and its row counts.

    ``location`` is the store's folder. If an earlier call left tables there, they are continued with
    the runs not applied yet; else, and without a location, a new store starts from copies of the
    stored input tables. ``runs`` limits the call to some of the run requests.
    """
    plan = RunPlan(LandedInputs(spark, data_dir, runs=runs))
    store = VersionedStore(spark, location or new_work_dir(spark, "ingest"))
    job = Ingest(plan, store)
    job.seed()
    job.apply(block_unit=block_unit)
    return store, store.totals()


def _log_totals(totals: DataFrame) -> None:
    for row in totals.collect():  # one row per stored table
        LOG.info("stored table %s holds %d rows", row["table"], row["Total"])


def refresh_existing_tables(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc), location: str | None = None
) -> DataFrame:
    """Ingest the runs requested before ``split``, then continue the same store with all others.

    Returns every row of the four stored tables as table and cells.
    """
    location = location or new_work_dir(spark, "refresh-store")
    requests = LandedInputs(spark, data_dir).runs
    for runs in (requests.where(F.col("requested_at") < F.lit(split)), None):
        store, totals = run_ingest(spark, data_dir, location=location, runs=runs)
        _log_totals(totals)
    return _stored_cells(store)


def _stored_cells(store: VersionedStore) -> DataFrame:
    """Every row of the four stored tables as table and cells."""
    prices = store.scan(PRICES).select(F.lit(PRICES).alias("table"), F.array(*STORED_PRICE_COLUMNS).alias("cells"))
    return prices.union(_read_lookups(store))


def withdraw_runs(spark: SparkSession, data_dir: str, request_ids: list[int] | None = None, location: str | None = None) -> DataFrame:
    """Take wrongly submitted runs back: the stored tables as if these runs had never been applied.

    All runs are ingested first, continuing the store at ``location`` if there is one. By default the latest
    valid run of each desk is withdrawn. Returns every row of the four stored tables as table and cells.
    """
    plan = _plan(spark, data_dir)
    store = VersionedStore(spark, location or new_work_dir(spark, "withdrawals"))
    job = Ingest(plan, store)
    job.seed()
    job.apply()
    if request_ids is None:
        valid = plan.landed.runs.join(plan.valid_runs.select("request_id"), "request_id", "left_semi")
        runs = valid.groupBy("desk").agg(F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    else:
        runs = spark.createDataFrame([(i,) for i in request_ids], "request_id bigint")
    job.withdraw(runs)
    return _stored_cells(store)


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table after every run is applied in requested_at order.

    The row count of each stored table is reported to the log (one short line per table).
    """
    store, totals = run_ingest(spark, data_dir)
    _log_totals(totals)
    return store.scan(PRICES)


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ingest after its first month of runs, start it again, and return the price table.

    The restarted job reads the progress table and applies only the runs not yet applied.
    """
    store = VersionedStore(spark, new_work_dir(spark, "rerun"))
    first = Ingest(_plan(spark, data_dir), store)
    first.seed()
    first.apply(block_unit="month", max_blocks=1)
    # The restarted job finds the first month recorded as applied and applies the rest as
    # one block; the order guard makes that equal to resuming month by month.
    again = Ingest(_plan(spark, data_dir), store)
    again.seed()
    again.apply()
    return store.scan(PRICES)


def quarantine_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid runs with their reasons, written to a quarantine table; valid runs load as usual."""
    plan = _plan(spark, data_dir)
    entries = mf.split_entries(plan.manifested)
    n_files = entries.groupBy("request_id").agg(F.count_distinct("file_name").cast("int").alias("n_files"))
    bad = plan.validation.where(~F.col("valid")).join(
        plan.landed.runs.select("request_id", "desk", "business_date"), "request_id"
    )
    out = bad.join(n_files, "request_id", "left").select(
        "request_id", "desk", "business_date", "reasons", F.coalesce("n_files", F.lit(0)).alias("n_files")
    )
    store = VersionedStore(spark, new_work_dir(spark, "quarantine"))
    job = Ingest(plan, store)
    job.seed()
    job.apply()
    store.commit({"quarantine": out})
    return store.scan("quarantine")


def rebuild_lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lookup tables after every run: target, cells."""
    return FinalState(_plan(spark, data_dir)).lookups


def price_rows_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price rows per (Type, DateAsOf) after every run."""
    prices = FinalState(_plan(spark, data_dir)).prices
    return prices.groupBy("Type", "DateAsOf").agg(F.count(F.lit(1)).alias("n"))


def security_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security: how many stored Type partitions hold it after every run, and in how many rows."""
    prices = FinalState(_plan(spark, data_dir)).prices
    return prices.groupBy("GenevaSycode").agg(
        F.count_distinct("Type").alias("n_types"), F.count(F.lit(1)).alias("n_rows")
    )


def partition_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored Type partition: its as-of date and the run that last replaced it (NULL if none)."""
    fs = FinalState(_plan(spark, data_dir))
    parts = fs.prices.groupBy("Type").agg(F.first("DateAsOf").alias("DateAsOf"))
    return parts.join(fs.price_writers.select("Type", "request_id"), "Type", "left")


# ====================================================================== per-run loads
def _load(spark: SparkSession, data_dir: str, location: str | None) -> tuple[RunPlan, Ingest]:
    """A plan over all runs and the store at ``location`` (a new one by default) to load into."""
    plan = _plan(spark, data_dir)
    job = Ingest(plan, VersionedStore(spark, location or new_work_dir(spark, "load")))
    job.seed()
    return plan, job


def load_lookup_workbook(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Replace the three stored lookup tables by those of the last valid run with a lookup file.

    Returns the cleaned lookup rows of every valid run. Runs whose workbook lacks a sheet are invalid and
    write nothing.
    """
    plan, job = _load(spark, data_dir, location)
    job.load_lookups()
    b = plan.lookup_batches.join(plan.valid_runs.select("request_id"), "request_id", "left_semi")
    return b.select("request_id", "target", F.explode("rows").alias("cells"))


def load_price_workbooks(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Replace the Types that price workbooks load in the stored price table; returns every valid run's workbook rows."""
    plan, job = _load(spark, data_dir, location)
    job.load_prices("workbook")
    return plan.clean_price_rows.where(F.col("route") == "workbook").drop("route")


def load_price_csvs(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Replace the Types that price CSVs load in the stored price table; returns every valid run's CSV rows.

    With the ``location`` of a workbook load this gives the table that both loads of all runs leave.
    """
    plan, job = _load(spark, data_dir, location)
    job.load_prices("csv")
    return plan.clean_price_rows.where(F.col("route") == "csv").drop("route")


def clean_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean, tagged price row of every valid run, with its route."""
    return _plan(spark, data_dir).clean_price_rows


def validate_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with its failure reasons; valid when there are none."""
    return _plan(spark, data_dir).validation


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean price rows bound to the stored table's eleven string columns and order."""
    rows = _plan(spark, data_dir).clean_price_rows
    return rows.select(*[F.col(c).cast("string").alias(c) for c in STORED_PRICE_COLUMNS])


def union_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid run, the workbook rows followed by the CSV rows, as one batch."""
    rows = _plan(spark, data_dir).clean_price_rows
    return rows.select("request_id", "route", *STORED_PRICE_COLUMNS)


# ====================================================================== manifest
def parse_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.manifest_entries(_plan(spark, data_dir).manifested)


def split_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.split_entries(_plan(spark, data_dir).manifested)


def latest_item_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).files.select("request_id", "file_name", "item_id", "pos")


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).files.select("request_id", "file_name", "item_id", "pos", "route")


def files_for_route(spark: SparkSession, data_dir: str, route: str = "workbook") -> DataFrame:
    """The files of one route ('lookup', 'workbook' or 'csv') across all runs."""
    f = _plan(spark, data_dir).files
    return f.where(F.col("route") == route).select("request_id", "file_name", "item_id", "pos")


def first_lookup_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).lookup_files


def route_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _plan(spark, data_dir).files
    return f.select("request_id", "file_name", mf.extension_rule(F.col("file_name")).alias("route"))


def request_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-service address of every response a run needs."""
    return first_documents(_plan(spark, data_dir))


def first_documents(plan: RunPlan) -> DataFrame:
    """The documents that manifests name: request_id, item_id, kind and location."""
    cfg = plan.cfg
    f = plan.files
    lookup = plan.lookup_files.select(
        "request_id", "item_id", F.lit("listing").alias("kind"), request_location(cfg.listing_template, F.col("item_id"), cfg).alias("location")
    )
    wb = f.where(F.col("route") == "workbook").select(
        "request_id",
        "item_id",
        F.lit("range").alias("kind"),
        request_location(cfg.range_template, F.col("item_id"), cfg, sheet=cfg.price_sheet).alias("location"),
    )
    csv = f.where(F.col("route") == "csv").select(
        "request_id", "item_id", F.lit("metadata").alias("kind"), request_location(cfg.item_template, F.col("item_id"), cfg).alias("location")
    )
    return lookup.unionByName(wb).unionByName(csv).distinct()


def run_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _plan(spark, data_dir).files

    def n(route: str):
        return F.count_distinct(F.when(F.col("route") == route, F.col("file_name"))).cast("int")

    return f.groupBy("request_id").agg(n("lookup").alias("n_lookup"), n("workbook").alias("n_workbook"), n("csv").alias("n_csv"))


def manifest_repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = _plan(spark, data_dir)
    return mf.repeated_names(plan.manifested, plan.files)


def type_from_workbook_name(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _plan(spark, data_dir).files.where(F.col("route") == "workbook")
    return f.select("request_id", "file_name", "type", F.col("type").isNotNull().alias("ok"))


def type_from_csv_name(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _plan(spark, data_dir).files.where(F.col("route") == "csv")
    return f.select("request_id", "file_name", "type", F.col("type").isNotNull().alias("ok"))


def capitalize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw type text and its capitalised form."""
    f = _plan(spark, data_dir).files
    raw = F.when(F.col("route") == "workbook", workbook_raw_type(F.col("file_name"))).when(
        F.col("route") == "csv", csv_raw_type(F.col("file_name"))
    )
    r = f.select(raw.alias("raw")).where(F.col("raw").isNotNull() & (F.col("raw") != "")).distinct()
    return r.select("raw", capitalize_first(F.col("raw")).alias("type"))


def type_name_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _plan(spark, data_dir).files
    return f.where(F.col("route").isin("workbook", "csv") & F.col("type").isNull()).select("request_id", "file_name", "route")


def touched_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).touched_types


# ====================================================================== sources
def fetch_follow_up_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land what first responses name: every sheet of a run's lookup workbook and each CSV item's content.

    The landed response tables stand in for the document service. Each document is written with its
    exact bytes; returns one row per named document with its address, size and SHA-256 (null if it
    never landed).
    """
    plan = _plan(spark, data_dir)
    landed = plan.landed
    keys = ["request_id", "item_id", "kind", "sheet_name", "location"]
    sheets = plan.listings.where("status = 'ok'").select("request_id", "item_id", F.explode("sheet_names").alias("sheet_name")).distinct()
    address = F.concat(F.lit(f"{plan.cfg.service_base}/items/"), "item_id", F.lit("/workbook/worksheets/"), "sheet_name", F.lit("/usedRange/"))
    ranges = landed.sheet_ranges.select("request_id", "item_id", "sheet_name", F.encode("body", "UTF-8").alias("document"))
    sheets = sheets.join(ranges, ["request_id", "item_id", "sheet_name"], "left").select(
        "request_id", "item_id", F.lit("sheet").alias("kind"), "sheet_name", address.alias("location"), "document"
    )
    items = plan.files.where("route = 'csv'").select("request_id", "item_id").distinct().join(rs.resolve_downloads(landed), ["request_id", "item_id"])
    contents = landed.csv_files.select("request_id", "item_id", "download_url", F.col("content").alias("document"))
    contents = items.join(contents, ["request_id", "item_id", "download_url"], "left").select(
        "request_id", "item_id", F.lit("content").alias("kind"), F.lit(None).cast("string").alias("sheet_name"), F.col("download_url").alias("location"), "document"
    )
    documents = write_table(sheets.unionByName(contents), "follow-ups")
    return documents.select(*keys, F.octet_length("document").cast("bigint").alias("n_bytes"), F.sha2("document", 256).alias("sha256"))


def list_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.list_sheets(LandedInputs(spark, data_dir))


def read_sheet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.read_sheet_values(LandedInputs(spark, data_dir))


def read_sheet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.read_sheet_text(LandedInputs(spark, data_dir))


def read_named_sheet(spark: SparkSession, data_dir: str, sheet: str = "Pricing") -> DataFrame:
    """Grid rows of one named sheet of every workbook-route file: request_id, file_name, row_idx, cells."""
    landed = LandedInputs(spark, data_dir)
    plan = RunPlan(landed)
    values = rs.read_sheet_values(landed).where(F.col("sheet_name") == sheet)
    wb = plan.files.where(F.col("route") == "workbook").select("request_id", "item_id", "file_name")
    return wb.join(values, ["request_id", "item_id"]).select("request_id", "file_name", "row_idx", "cells")


def resolve_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.resolve_downloads(LandedInputs(spark, data_dir))


def decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.decode_documents(LandedInputs(spark, data_dir))


def csv_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.csv_grid(LandedInputs(spark, data_dir))


def skip_preamble(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return rs.skip_preamble(LandedInputs(spark, data_dir), n)


def error_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.error_responses(LandedInputs(spark, data_dir))


def late_landings(spark: SparkSession, data_dir: str, lag_seconds: int = 3600) -> DataFrame:
    return rs.late_landings(LandedInputs(spark, data_dir), lag_seconds)


def invalid_utf8_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV documents that are not valid UTF-8, with their manifest file name."""
    landed = LandedInputs(spark, data_dir)
    docs = landed.table("csv_files").where(~F.is_valid_utf8(F.col("content").cast("string"))).select(
        "request_id", "item_id", F.length("content").cast("bigint").alias("n_bytes")
    ).dropDuplicates(["request_id", "item_id"])
    names = RunPlan(landed).files.groupBy("request_id", "item_id").agg(F.min("file_name").alias("file_name"))
    return docs.join(names, ["request_id", "item_id"], "left").select("request_id", "item_id", "file_name", "n_bytes")


# ====================================================================== grid steps
def _price_grid_rows(plan: RunPlan) -> DataFrame:
    """tag_source_file: every readable price file's grid rows with the manifest file name."""
    pf = plan.price_files.where(F.col("grid").isNotNull())
    return explode_grid(pf.select("request_id", "file_name", "route", "grid"))


def tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return _price_grid_rows(_plan(spark, data_dir))


def _fitting_files(plan: RunPlan) -> DataFrame:
    """Readable price files whose rows fit the nine price columns."""
    ok = F.when(F.col("route") == "workbook", F.col("width") == plan.cfg.price_width).otherwise(~F.col("beyond"))
    return plan.price_files.where(F.col("grid").isNotNull() & ok)


def _positional(plan: RunPlan) -> DataFrame:
    """rename_positional: data rows bound to the nine price columns, files of a wrong width excluded."""
    rows = explode_grid(_fitting_files(plan).select("request_id", "file_name", "route", "header_idx", "grid"))
    rows = rows.where(F.col("row_idx") > F.col("header_idx"))
    is_csv = F.col("route") == "csv"

    def cell(i):
        c = F.get(F.col("cells"), i)
        return F.when(is_csv, F.coalesce(c, F.lit(""))).otherwise(c)

    return rows.select("request_id", "file_name", "row_idx", *[cell(i).alias(c) for i, c in enumerate(PRICE_COLUMNS)])


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positional(_plan(spark, data_dir))


def _blanks_to_null(plan: RunPlan) -> DataFrame:
    return _positional(plan).select(
        "request_id", "file_name", "row_idx", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in PRICE_COLUMNS]
    )


def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _blanks_to_null(_plan(spark, data_dir))


def _drop_blank_rows(plan: RunPlan) -> DataFrame:
    return _blanks_to_null(plan).na.drop("all", subset=list(PRICE_COLUMNS))


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drop_blank_rows(_plan(spark, data_dir))


def _nulls_to_blank(plan: RunPlan) -> DataFrame:
    return _drop_blank_rows(plan).na.fill("", subset=list(PRICE_COLUMNS))


def nulls_to_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nulls_to_blank(_plan(spark, data_dir))


def distinct_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``nulls_to_blank``, each once per file. A file is one document, which holds its distinct rows."""
    rows = _fitting_files(_plan(spark, data_dir)).select("request_id", "file_name", F.explode("kept").alias("cells"))
    return rows.select("request_id", "file_name", *[F.col("cells")[i].alias(c) for i, c in enumerate(PRICE_COLUMNS)])


def stamp_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of files with a usable Type, in runs with an as-of date, tagged with both."""
    plan = _plan(spark, data_dir)
    types = plan.files.where(F.col("type").isNotNull()).select("request_id", "file_name", F.col("type").alias("Type"))
    dates = plan.as_of.where(F.col("as_of").isNotNull()).select("request_id", F.col("as_of").alias("DateAsOf"))
    return _nulls_to_blank(plan).join(types, ["request_id", "file_name"]).join(dates, "request_id")


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every non-price sheet as maps from header text to cell."""
    landed = LandedInputs(spark, data_dir)
    r = rs.landed_range_grids(landed).where(
        F.col("b.error").isNull() & F.col("b.values").isNotNull() & (F.col("sheet_name") != "Pricing")
    )
    g = r.select("request_id", "item_id", "sheet_name", F.get(F.col("b.values"), 0).alias("header"), F.col("b.values").alias("grid"))
    rows = explode_grid(g).where(F.col("row_idx") > 0)
    return rows.select("request_id", "item_id", "sheet_name", "row_idx", header_record(F.col("header"), F.col("cells")).alias("record"))


def strip_header_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct header cell seen in a sheet's first row or a CSV header record, and its name."""
    landed = LandedInputs(spark, data_dir)
    sheets = rs.landed_range_grids(landed).where(F.col("b.error").isNull() & F.col("b.values").isNotNull())
    sheet_heads = sheets.select(F.explode(F.get(F.col("b.values"), 0)).alias("raw"))
    csv_heads = rs.skip_preamble(landed).where("is_header").select(F.explode("cells").alias("raw"))
    raws = sheet_heads.unionByName(csv_heads).where(F.col("raw").isNotNull()).distinct()
    return raws.select("raw", strip_spaces(F.col("raw")).alias("name"))


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    pf = _plan(spark, data_dir).price_files
    width = F.when(F.col("route") == "workbook", F.col("width")).otherwise(
        F.greatest(
            F.coalesce(F.size("header"), F.lit(0)),
            F.aggregate(
                F.slice(F.col("grid"), F.col("header_idx") + 2, F.greatest(F.size("grid"), F.lit(1))),
                F.lit(0),
                lambda acc, r: F.greatest(
                    acc,
                    F.coalesce(
                        F.array_max(
                            F.filter(
                                F.sequence(F.lit(1), F.greatest(F.size(r), F.lit(1))),
                                lambda i: F.coalesce(F.get(r, i - 1), F.lit("")) != "",
                            )
                        ),
                        F.lit(0),
                    ),
                ),
            ),
        )
    )
    w = pf.where(F.col("grid").isNotNull()).select("request_id", "file_name", width.cast("int").alias("width"))
    return w.where(F.col("width") != 9)


def cleaning_loss_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = _plan(spark, data_dir)
    pf = plan.price_files.join(plan.valid_runs.select("request_id"), "request_id", "left_semi")
    return pf.select("request_id", "file_name", "n_data", "n_blank", "n_repeat", "n_kept")


# ====================================================================== lookup steps
def dispatch_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).lookup_sheet_requests.select("request_id", "item_id", "sheet_name", "target")


def first_pricing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).first_pricing_day


def as_of_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).as_of


def _distinct_lookup_rows(plan: RunPlan) -> DataFrame:
    sheets = plan.lookup_sheets.where(~F.col("missing") & ~F.col("error"))
    rows = explode_grid(sheets.select("request_id", "target", "grid")).where(F.col("row_idx") > 0)
    bound = F.when(F.col("target") == "pricing_days", pad_to(F.col("cells"), 3)).otherwise(pad_to(F.col("cells"), 2))
    rows = rows.select("request_id", "target", "row_idx", bound.alias("cells")).where(~is_blank(F.col("cells")))
    rows = rows.select("request_id", "target", "row_idx", blanks_filled(F.col("cells")).alias("cells"))
    return rows.groupBy("request_id", "target", "cells").agg(F.min("row_idx").alias("row_idx")).select(
        "request_id", "target", "row_idx", "cells"
    )


def distinct_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_lookup_rows(_plan(spark, data_dir))


def lookup_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_lookup_rows(_plan(spark, data_dir)).where(F.col("target") == "traders")
    pairs = F.array(
        F.struct(F.lit("Sycode").alias("column"), F.get(F.col("cells"), 0).alias("value")),
        F.struct(F.lit("Trader").alias("column"), F.get(F.col("cells"), 1).alias("value")),
    )
    return t.select("request_id", F.explode(pairs).alias("p")).select("request_id", "p.column", "p.value").distinct()


def trader_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities mapped to two or more traders, in the stored mapping or a valid run's mapping."""
    plan = _plan(spark, data_dir)
    stored = plan.landed.trader_store.select(
        F.lit("stored").alias("source"), F.lit(None).cast("bigint").alias("request_id"), "Sycode", "Trader"
    )
    batches = plan.lookup_batches.where(F.col("target") == "traders").join(plan.valid_runs.select("request_id"), "request_id", "left_semi")
    runs = batches.select("request_id", F.explode("rows").alias("c")).select(
        F.lit("run").alias("source"), "request_id", F.col("c")[0].alias("Sycode"), F.col("c")[1].alias("Trader")
    )
    g = stored.unionByName(runs).groupBy("source", "request_id", "Sycode").agg(
        F.sort_array(F.collect_set("Trader")).alias("traders")
    )
    return g.where(F.size("traders") >= 2)


def lookup_changes_between_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each valid lookup run's trader mapping differs from the previous valid lookup run's."""
    plan = _plan(spark, data_dir)
    order = plan.lookup_runs.select("request_id", "requested_at").withColumn("month", F.date_trunc("month", "requested_at"))
    # Pair each run with its predecessor without one global ordered pass: within a month a
    # window does it; the first run of a month takes the last run of the latest earlier month,
    # found from a table with one row per month.
    in_month = Window.partitionBy("month").orderBy("requested_at", "request_id")
    ranked = order.select("request_id", "month", F.lag("request_id").over(in_month).alias("prev_in_month"))
    month_last = order.groupBy("month").agg(F.max_by("request_id", order_key()).alias("last_id"))
    months = Window.orderBy("month")
    carry = month_last.select("month", F.lag("last_id").over(months).alias("carry"))
    pairs = (
        ranked.join(carry, "month")
        .select("request_id", F.coalesce("prev_in_month", "carry").alias("prev_request_id"))
        .where(F.col("prev_request_id").isNotNull())
    )
    rows = _distinct_lookup_rows(plan).where(F.col("target") == "traders").select("request_id", "cells")
    cur = pairs.join(rows, "request_id").select("request_id", "prev_request_id", "cells", F.lit(1).alias("in_cur"))
    prev = pairs.join(rows.withColumnRenamed("request_id", "prev_request_id"), "prev_request_id").select(
        "request_id", "prev_request_id", "cells", F.lit(1).alias("in_prev")
    )
    both = cur.join(prev, ["request_id", "prev_request_id", "cells"], "full")
    counts = both.groupBy("request_id", "prev_request_id").agg(
        F.sum(F.when(F.col("in_prev").isNull(), 1).otherwise(0)).cast("bigint").alias("n_added"),
        F.sum(F.when(F.col("in_cur").isNull(), 1).otherwise(0)).cast("bigint").alias("n_removed"),
        F.sum(F.when(F.col("in_cur").isNotNull() & F.col("in_prev").isNotNull(), 1).otherwise(0)).cast("bigint").alias("n_same"),
    )
    return pairs.join(counts, ["request_id", "prev_request_id"], "left").select(
        "request_id",
        "prev_request_id",
        F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added"),
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("n_same", F.lit(0)).cast("bigint").alias("n_same"),
    )


# ====================================================================== price reports
def approx_distinct_securities_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct securities per Type across all loads (HyperLogLog++, 1% error)."""
    rows = _plan(spark, data_dir).clean_price_rows
    return rows.groupBy("Type").agg(F.approx_count_distinct("GenevaSycode", rsd=0.01).cast("bigint").alias("n_securities"))


def csv_overrides_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _plan(spark, data_dir).clean_price_rows
    c = rows.groupBy("request_id", F.col("Type").alias("type")).agg(
        F.sum(F.when(F.col("route") == "workbook", 1).otherwise(0)).cast("bigint").alias("n_workbook_rows"),
        F.sum(F.when(F.col("route") == "csv", 1).otherwise(0)).cast("bigint").alias("n_csv_rows"),
    )
    return c.where((F.col("n_workbook_rows") > 0) & (F.col("n_csv_rows") > 0))


def csv_workbook_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid run and Type with both a workbook and a CSV file: rows found in only one of them."""
    rows = _plan(spark, data_dir).clean_price_rows
    keyed = rows.select("request_id", F.col("Type").alias("type"), "route", F.array(*PRICE_COLUMNS).alias("cells")).distinct()
    per = keyed.groupBy("request_id", "type", "cells").agg(
        F.max(F.col("route") == "workbook").alias("in_wb"), F.max(F.col("route") == "csv").alias("in_csv")
    )
    both = keyed.groupBy("request_id", "type").agg(F.count_distinct("route").alias("n_routes")).where("n_routes = 2")
    out = per.join(both, ["request_id", "type"], "left_semi").groupBy("request_id", "type").agg(
        F.sum(F.when(F.col("in_wb") & ~F.col("in_csv"), 1).otherwise(0)).cast("bigint").alias("n_only_workbook"),
        F.sum(F.when(F.col("in_csv") & ~F.col("in_wb"), 1).otherwise(0)).cast("bigint").alias("n_only_csv"),
    )
    return out


def repeated_security_in_file(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _plan(spark, data_dir).clean_price_rows
    g = rows.groupBy("request_id", "file_name", "GenevaSycode").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.where(F.col("n_rows") >= 2)


def run_outcomes_per_desk_day(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = _plan(spark, data_dir)
    runs = plan.landed.runs
    g = runs.groupBy("desk", "business_date").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.max_by("request_id", order_key()).alias("last_request_id")
    )
    v = plan.validation.select(F.col("request_id").alias("last_request_id"), F.col("valid").alias("last_valid"))
    return g.join(v, "last_request_id", "left").select("desk", "business_date", "n_attempts", "last_request_id", "last_valid")


# ====================================================================== table operations
def _first_run(plan: RunPlan, runs: DataFrame) -> DataFrame:
    """The earliest of ``runs`` (request_id) in requested_at order, as a one-row DataFrame."""
    r = runs.join(plan.landed.runs.select("request_id", "requested_at"), "request_id")
    return r.agg(F.min_by("request_id", order_key()).alias("request_id")).where(F.col("request_id").isNotNull())


def _pick_run(plan: RunPlan, runs: DataFrame, request_id: int | None) -> DataFrame:
    """One row with the run's id, marked as small so that documents joined to it are not shuffled."""
    if request_id is not None:
        return F.broadcast(plan.landed.spark.createDataFrame([(request_id,)], "request_id bigint"))
    return F.broadcast(materialize(_first_run(plan, runs)))


def _lookup_rows_of(plan: RunPlan, run: DataFrame) -> DataFrame:
    return plan.lookup_batches.join(run, "request_id", "left_semi").select("target", F.explode("rows").alias("cells"))


def _lookup_table_rows(rows: DataFrame, target: str) -> DataFrame:
    cols = LOOKUP_COLUMNS[target]
    t = rows.where(F.col("target") == target)
    return t.select(*[F.col("cells")[i].alias(c) for i, c in enumerate(cols)])


def _read_lookups(store: TableStore | VersionedStore) -> DataFrame:
    parts = [
        store.scan(t).select(F.lit(t).alias("target"), F.array(*cols).alias("cells"))
        for t, cols in LOOKUP_COLUMNS.items()
        if store.exists(t)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_lookup_tables(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Create the three lookup tables from one run's lookup rows where they do not exist yet."""
    plan = _plan(spark, data_dir)
    run = _pick_run(plan, plan.lookup_runs.select("request_id"), request_id)
    rows = _lookup_rows_of(plan, run)
    store = _store(spark, "lookups")
    for target in LOOKUP_COLUMNS:
        store.create(_lookup_table_rows(rows, target), target)
    return _read_lookups(store)


def full_refresh_lookup(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Replace each lookup table (stored copies, no pricing days yet) with one run's batch."""
    plan = _plan(spark, data_dir)
    run = _pick_run(plan, plan.lookup_runs.select("request_id"), request_id)
    rows = materialize(_lookup_rows_of(plan, run))
    store = _store(spark, "refresh")
    store.create(plan.landed.trader_store, "traders")
    store.create(plan.landed.exclusion_store, "exclusions")
    for target in LOOKUP_COLUMNS:
        store.full_refresh(_lookup_table_rows(rows, target), target)
    return _read_lookups(store)


def truncate_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty a copy of the stored trader mapping; the table and its columns remain."""
    store = _store(spark, "truncate")
    store.create(LandedInputs(spark, data_dir).trader_store, "traders")
    store.truncate("traders")
    return store.scan("traders")


def scan_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the price table partitioned by Type and read it back in declared column order."""
    store = _store(spark, "scan")
    store.create(LandedInputs(spark, data_dir).price_store, PRICES)
    return store.scan(PRICES)


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each stored table that exists."""
    landed = LandedInputs(spark, data_dir)
    store = _store(spark, "totals")
    store.create(landed.price_store, PRICES)
    store.create(landed.trader_store, "traders")
    store.create(landed.exclusion_store, "exclusions")
    return store.totals()


def drop_type_partitions(spark: SparkSession, data_dir: str, types: tuple[str, ...] = ("Pre", "Day1 ")) -> DataFrame:
    """Remove whole Type partitions from a copy of the stored price table."""
    store = _store(spark, "drop")
    store.create(LandedInputs(spark, data_dir).price_store, PRICES)
    values = spark.createDataFrame([(t,) for t in types], "Type string")
    store.drop_partitions(values, PRICES)
    return store.scan(PRICES)


def _run_price_rows(plan: RunPlan, run: DataFrame) -> DataFrame:
    """A run's rows as a partition replacement leaves them: per Type, CSV rows if any CSV file has it."""
    touched = plan.touched_types.join(run, "request_id", "left_semi").select(
        "request_id", F.col("type").alias("Type"), F.when(F.col("from_csv"), F.lit("csv")).otherwise(F.lit("workbook")).alias("route")
    )
    return plan.clean_price_rows.join(touched, ["request_id", "Type", "route"], "left_semi")


def replace_type_partitions(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Replace the Type partitions one valid run loads in a copy of the stored price table."""
    plan = _plan(spark, data_dir)
    loads = plan.valid_runs.join(plan.touched_types, "request_id", "left_semi").select("request_id")
    run = _pick_run(plan, loads, request_id)
    store = _store(spark, "replace")
    store.create(plan.landed.price_store, PRICES)
    rows = materialize(_run_price_rows(plan, run).select(*STORED_PRICE_COLUMNS))
    store.replace_partitions(rows, PRICES)
    return store.scan(PRICES)


def create_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the price table, partitioned by Type, from the first valid run that loads a Type."""
    plan = _plan(spark, data_dir)
    loads = plan.valid_runs.join(plan.touched_types, "request_id", "left_semi").select("request_id")
    run = _pick_run(plan, loads, None)
    store = _store(spark, "create")
    store.create(_run_price_rows(plan, run).select(*STORED_PRICE_COLUMNS), PRICES)
    return store.scan(PRICES)


def append_price_rows(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Append one valid run's price rows, by column name, to a copy of the stored price table."""
    plan = _plan(spark, data_dir)
    loads = plan.valid_runs.join(plan.touched_types, "request_id", "left_semi").select("request_id")
    run = _pick_run(plan, loads, request_id)
    store = _store(spark, "append")
    store.create(plan.landed.price_store, PRICES)
    rows = plan.clean_price_rows.join(run, "request_id", "left_semi").select(*STORED_PRICE_COLUMNS)
    store.append(materialize(rows), PRICES)
    return store.scan(PRICES)


def replace_first_exclusion(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Variant refresh: delete stored exclusions equal to the batch's first row, then add the batch."""
    plan = _plan(spark, data_dir)
    ex = _distinct_lookup_rows(plan).where(F.col("target") == "exclusions")
    run = _pick_run(plan, ex.select("request_id").distinct().join(plan.valid_runs, "request_id", "left_semi"), request_id)
    batch = ex.join(run, "request_id", "left_semi")
    first = batch.agg(F.min_by("cells", "row_idx").alias("c")).select(
        F.col("c")[0].alias("GenevaSycode"), F.col("c")[1].alias("Reason")
    )
    kept = plan.landed.exclusion_store.join(first, ["GenevaSycode", "Reason"], "left_anti")
    added = batch.select(F.col("cells")[0].alias("GenevaSycode"), F.col("cells")[1].alias("Reason"))
    return kept.select("GenevaSycode", "Reason").unionByName(added)


def replace_by_trader_lists(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Variant refresh: delete stored rows whose Sycode and Trader each occur in the batch, then add it."""
    plan = _plan(spark, data_dir)
    tr = _distinct_lookup_rows(plan).where(F.col("target") == "traders")
    run = _pick_run(plan, tr.select("request_id").distinct().join(plan.valid_runs, "request_id", "left_semi"), request_id)
    batch = tr.join(run, "request_id", "left_semi").select(F.col("cells")[0].alias("Sycode"), F.col("cells")[1].alias("Trader"))
    stored = plan.landed.trader_store.select("Sycode", "Trader")
    codes = batch.select("Sycode").distinct().withColumn("code_hit", F.lit(True))
    traders = batch.select("Trader").distinct().withColumn("trader_hit", F.lit(True))
    marked = stored.join(codes, "Sycode", "left").join(traders, "Trader", "left")
    kept = marked.where(~(F.coalesce("code_hit", F.lit(False)) & F.coalesce("trader_hit", F.lit(False))))
    return kept.select("Sycode", "Trader").unionByName(batch)


def excluded_securities_in_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price rows, after every run, of securities the stored exclusion list names.

    The ingest never applies the exclusion list to prices; this report shows where the two
    disagree: GenevaSycode, Type, DateAsOf, Reason and n_rows. Codes compare exactly.
    """
    fs = FinalState(_plan(spark, data_dir))
    excluded = fs.lookups.where(F.col("target") == "exclusions").select(
        F.col("cells")[0].alias("GenevaSycode"), F.col("cells")[1].alias("Reason")
    ).distinct()
    counts = fs.prices.groupBy("GenevaSycode", "Type", "DateAsOf").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(excluded, "GenevaSycode").select("GenevaSycode", "Type", "DateAsOf", "Reason", "n_rows")
