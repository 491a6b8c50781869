"""The per-run plan: manifest, landed documents, validation, as-of dates and clean rows.

Shape of the work:

* The manifest of each run is decoded inside its row, exploded into entries and reduced to
  one file per name with a small ``groupBy(request_id, file_name)``.
* ``documents`` holds one row per document a run needs: the lookup listing, each dispatched
  lookup sheet, each price workbook's price sheet and each price CSV, with its grid parsed and
  every file-level check (width, blank rows, repeats, data rows) evaluated as array
  expressions on that row. It is materialised once, so validation, as-of dates, clean rows and
  the reports read it back instead of re-parsing response bodies.
* Validation is one small aggregation per run.
* Clean rows are exploded from the documents of valid runs only.

Shuffles: the landed copies of each response table are reduced to one row per key, documents
join their responses on (request_id, item_id[, sheet_name]), and per-run tables group on
request_id. Nothing is hashed on
``item_id`` alone, which would put the shared lookup workbook (one item id used by every desk)
on one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.config import DEFAULT_CONFIG, PRICE_COLUMNS, IngestConfig
from gridmill.functions.csv_text import csv_records
from gridmill.operators.grid import clean_rows, data_rows, dispatch_targets, distinct_rows
from gridmill.operators.manifest import first_lookup, manifest_files, with_manifest
from gridmill.session import input_listing, new_work_dir, reuse_or_build, write_table
from gridmill.sources.landed import LandedInputs
from gridmill.sources.landing import land_json_lines, read_landed_ranges

LISTING_SCHEMA = "struct<value:array<struct<name:string,position:int>>,error:struct<code:string>>"
RUN_COLUMNS = ("request_id", "desk", "business_date", "requested_at", "attempt", "input1", "as_of")
ALL_RESPONSES = ("run_requests", "item_metadata", "sheet_listings", "sheet_ranges", "csv_files")
EMPTY_GRID = "array<array<string>>"
#: Grids take much less space than in the default format.
DOCUMENT_COMPRESSION = "zstd"

# Columns of the documents table, in order.
DOCUMENT_COLUMNS = (
    "request_id",
    "kind",  # listing, lookup_sheet, workbook or csv
    "file_name",
    "item_id",
    "pos",
    "route",
    "type",
    "target",  # lookup sheets: pricing_days, exclusions or traders
    "sheet_name",
    "sheet_pos",
    "sheet_names",  # listings: the workbook's sheet names in order
    "missing",
    "error",
    "code",
    "bad_utf8",
    "width",
    "header",
    "grid",
    "header_idx",
)


def metadata_schema(cfg: IngestConfig) -> str:
    return f"struct<`{cfg.download_field}`:string,error:struct<code:string>>"


def order_key() -> Column:
    """Runs apply in requested_at order, ties broken by request_id."""
    return F.struct(F.col("requested_at"), F.col("request_id"))


def _doc(df: DataFrame, **cols) -> DataFrame:
    """Project ``df`` onto the documents layout; absent columns are NULL of the right type."""
    types = {
        "request_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "item_id": "string",
        "pos": "int",
        "route": "string",
        "type": "string",
        "target": "string",
        "sheet_name": "string",
        "sheet_pos": "int",
        "sheet_names": "array<string>",
        "missing": "boolean",
        "error": "boolean",
        "code": "string",
        "bad_utf8": "boolean",
        "width": "int",
        "header": "array<string>",
        "grid": EMPTY_GRID,
        "header_idx": "int",
    }
    out = []
    for name in DOCUMENT_COLUMNS:
        if name in cols:
            value = cols[name]
            value = F.col(value) if isinstance(value, str) else value
        elif name in df.columns:
            value = F.col(name)
        else:
            value = F.lit(None)
        out.append(value.cast(types[name]).alias(name))
    return df.select(*out)


class RunPlan:
    """Lazy DataFrames of one ingest over the landed inputs; each is built at most once."""

    def __init__(self, landed: LandedInputs, cfg: IngestConfig = DEFAULT_CONFIG, checkpoint: bool = True):
        self.landed = landed
        self.cfg = cfg
        # ``documents`` feeds validation, clean rows and reports; with ``checkpoint`` it is
        # written once to the shared work folder and read back afterwards, and the small
        # per-run tables are cached and reused by later jobs of the session.
        self.checkpoint = checkpoint
        self._persisted: list[DataFrame] = []

    def release(self) -> None:
        """Drop what this plan cached in executor memory (plans over a stream's micro-batch)."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @property
    def spark(self):
        return self.landed.spark

    def _shared(self, name: str, build, inputs: tuple[str, ...], durable: bool = False) -> DataFrame:
        """Build a derived table once and reuse it in later jobs of the session while the named
        landed inputs are unchanged.

        ``durable`` tables (the parsed documents) are written to the shared work folder, which
        cuts their lineage; small per-run tables are cached, since recomputing one after a lost
        executor only re-reads small inputs. Plans over a subset of runs (a stream's
        micro-batch) or without checkpointing keep their tables to themselves.
        """
        if self.checkpoint and durable and self.landed._runs is not None:
            return write_table(build(), name, DOCUMENT_COMPRESSION)
        if not self.checkpoint or self.landed._runs is not None:
            df = build().persist()
            self._persisted.append(df)
            return df
        paths = [self.landed.path(t) for t in inputs]
        key = (name, self.landed.data_dir, self.cfg)
        listing = tuple(f for t in inputs for f in self._input_files[t])
        keep = (lambda: write_table(build(), name, DOCUMENT_COMPRESSION)) if durable else (lambda: build().persist())
        return reuse_or_build(self.spark, key, paths, keep, listing)

    @cached_property
    def _input_files(self) -> dict[str, tuple]:
        """Files of each landed input, listed once per plan."""
        return {t: input_listing(self.spark, [self.landed.path(t)]) for t in ALL_RESPONSES}

    # ------------------------------------------------------------------ manifest
    @cached_property
    def manifested(self) -> DataFrame:
        """Run rows with their decoded manifest; small (one row per run) and used by every
        branch, so it is built once and cached."""
        return self._shared(
            "manifests", lambda: with_manifest(self.landed.runs.select(*RUN_COLUMNS), self.cfg), ("run_requests",)
        )

    @cached_property
    def files(self) -> DataFrame:
        """route_files: request_id, file_name, item_id, pos, route, type."""
        return self._shared("files", lambda: manifest_files(self.manifested, self.cfg), ("run_requests",))

    @cached_property
    def lookup_files(self) -> DataFrame:
        return first_lookup(self.files)

    # ------------------------------------------------------------------ lookup workbook
    @cached_property
    def listings(self) -> DataFrame:
        """Per run with a lookup file: listing status (missing, error, ok), sheet names, targets."""
        listed = self.landed.sheet_listings.select(
            "request_id", "item_id", F.from_json("body", LISTING_SCHEMA).alias("doc"), F.lit(True).alias("landed")
        )
        j = self.lookup_files.join(listed, ["request_id", "item_id"], "left")
        status = (
            F.when(F.col("landed").isNull(), F.lit("missing"))
            .when(F.col("doc.error").isNotNull() | F.col("doc.value").isNull(), F.lit("error"))
            .otherwise(F.lit("ok"))
        )
        names = F.transform(F.col("doc.value"), lambda v: v["name"])
        out = j.select(
            "request_id",
            "file_name",
            "item_id",
            status.alias("status"),
            F.col("doc.error.code").alias("code"),
            F.when(status == "ok", names).alias("sheet_names"),
            F.when(status == "ok", dispatch_targets(names, self.cfg)).alias("targets"),
        )
        return self._shared("listings", lambda: out, ("run_requests", "sheet_listings"))

    @cached_property
    def lookup_sheet_requests(self) -> DataFrame:
        """Dispatched lookup sheets: request_id, file_name, item_id, target, sheet_pos, sheet_name."""
        return self.listings.where(F.col("status") == "ok").select(
            "request_id", "file_name", "item_id", F.explode("targets").alias("t")
        ).select("request_id", "file_name", "item_id", "t.target", "t.sheet_pos", "t.sheet_name")

    # ------------------------------------------------------------------ used ranges
    def _range_grid(self, requests: DataFrame, text: Column) -> DataFrame:
        """The requested sheets with their landed range's grid and its status.

        Bodies are landed once as JSON lines and read back by Spark's JSON reader. Each line carries
        the columns of its request, so the parsed grids are not joined again.
        """
        keys = ["request_id", "item_id", "sheet_name"]
        # The requests are hashed and the bodies stream past them, so bodies are never sorted.
        lines = requests.hint("shuffle_hash").join(self.landed.sheet_ranges.select(*keys, "body"), keys, "left")
        lines = lines.withColumn("landed", F.col("body").isNotNull())
        request = lines.drop("body")
        path = new_work_dir(self.spark, "ranges")
        land_json_lines(lines.withColumn("body", F.coalesce("body", F.lit("null"))), request.columns, "body", path)
        j = read_landed_ranges(self.spark, path, request.schema.simpleString())
        grid = F.when(text, F.col("b.text")).otherwise(F.col("b.values"))
        present = F.col("landed")
        unreadable = present & (F.col("b").isNull() | F.col("b.error").isNotNull() | grid.isNull())
        width = F.coalesce(F.col("b.columnCount"), F.aggregate(grid, F.lit(0), lambda acc, r: F.greatest(acc, F.size(r))))
        return j.withColumn("missing", ~present).withColumn("error", unreadable).withColumn(
            "code", F.col("b.error.code")
        ).withColumn("width", F.when(present & ~unreadable, width)).withColumn(
            "grid", F.when(present & ~unreadable, grid)
        )

    # ------------------------------------------------------------------ documents
    @cached_property
    def documents(self) -> DataFrame:
        """One row per needed document with its parsed grid and file-level checks.

        Written once as a Parquet table in the shared work folder and reused by later jobs of
        the session while the landed inputs are unchanged (see ``reuse_or_build``).
        """
        return self._shared("documents", self._documents, ALL_RESPONSES, durable=True)

    def _documents(self) -> DataFrame:
        """One row per needed document with its parsed grid and file-level checks.

        Added columns: data (rows after the header), kept (distinct clean rows bound to the
        document's width, first occurrence first), n_data, n_blank, n_repeat, n_kept,
        width_bad (price files) and beyond (a CSV data cell filled beyond the ninth).
        """
        cfg = self.cfg
        listing = _doc(
            self.listings,
            kind=F.lit("listing"),
            route=F.lit("lookup"),
            missing=F.col("status") == "missing",
            error=F.col("status") == "error",
        )
        # Lookup sheets and price sheets share one join to the landed ranges (one JSON scan).
        sheet_req = self.lookup_sheet_requests.select(
            "request_id", "item_id", "sheet_name", "file_name", F.lit(None).cast("int").alias("pos"),
            F.lit("lookup").alias("route"), F.lit(None).cast("string").alias("type"), "target", "sheet_pos",
            F.lit("lookup_sheet").alias("kind"),
        )
        wb_req = self.files.where(F.col("route") == "workbook").select(
            "request_id", "item_id", F.lit(cfg.price_sheet).alias("sheet_name"), "file_name", "pos", "route", "type",
            F.lit("price").alias("target"), F.lit(None).cast("int").alias("sheet_pos"), F.lit("workbook").alias("kind"),
        )
        ranged = self._range_grid(sheet_req.unionByName(wb_req), F.col("target") == "pricing_days")
        ranged = _doc(
            ranged,
            bad_utf8=F.when(F.col("kind") == "workbook", F.lit(False)),
            header=F.get(F.col("grid"), 0),
            header_idx=F.lit(0),
        )
        csv = self._csv_documents()
        docs = listing.unionByName(ranged).unionByName(csv)

        data = F.coalesce(data_rows(F.col("grid"), F.col("header_idx")), F.array().cast(EMPTY_GRID))
        price = F.col("kind").isin("workbook", "csv")
        width = cfg.price_width

        def cleaned_of(d):
            return (
                F.when(price, clean_rows(d, width))
                .when(F.col("target") == "pricing_days", clean_rows(d, 3))
                .otherwise(clean_rows(d, 2))
            )

        def distinct_of(c):
            return (
                F.when(price, distinct_rows(c, width))
                .when(F.col("target") == "pricing_days", distinct_rows(c, 3))
                .otherwise(distinct_rows(c, 2))
            )

        def beyond_of(d):
            return F.exists(
                d,
                lambda r: (F.size(r) > width)
                & F.exists(F.slice(r, width + 1, F.greatest(F.size(r), F.lit(1))), lambda c: F.coalesce(c, F.lit("")) != ""),
            )

        # Each expensive array is bound once to a lambda variable (``let`` style), so the
        # cleaned rows are computed once per document however many statistics read them.
        def stats_of(d):
            def with_clean(c):
                def with_kept(k):
                    return F.struct(
                        F.size(d).cast("bigint").alias("n_data"),
                        (F.size(d) - F.size(c)).cast("bigint").alias("n_blank"),
                        (F.size(c) - F.size(k)).cast("bigint").alias("n_repeat"),
                        F.size(k).cast("bigint").alias("n_kept"),
                        k.alias("kept"),
                        F.get(c, 0).alias("first_row"),
                        F.when(F.col("kind") == "csv", beyond_of(d)).otherwise(F.lit(False)).alias("beyond"),
                    )

                return F.get(F.transform(F.array(distinct_of(c)), with_kept), 0)

            return F.get(F.transform(F.array(cleaned_of(d)), with_clean), 0)

        stats = F.get(F.transform(F.array(data), stats_of), 0)
        width_bad = F.when(F.col("kind") == "workbook", F.col("width") != width).when(
            F.col("kind") == "csv", (F.coalesce(F.size("header"), F.lit(-1)) != width) | F.col("beyond")
        )
        out = (
            docs.withColumn("s", stats)
            .select(*docs.columns, "s.*")
            .withColumn("width_bad", F.coalesce(width_bad, F.lit(False)))
        )
        return out

    def _csv_documents(self) -> DataFrame:
        """CSV-route files: metadata, download address, strict UTF-8 text and the record grid."""
        cfg = self.cfg
        cf = self.files.where(F.col("route") == "csv")
        meta = self.landed.item_metadata.select(
            "request_id", "item_id", F.from_json("body", metadata_schema(cfg)).alias("m"), F.lit(True).alias("meta_landed")
        )
        docs = self.landed.csv_files.select(
            "request_id", "item_id", F.col("download_url").alias("doc_url"), "content", F.lit(True).alias("doc_landed")
        )
        j = cf.join(meta, ["request_id", "item_id"], "left").join(docs, ["request_id", "item_id"], "left")
        url = F.col("m").getField(cfg.download_field)
        meta_error = F.col("meta_landed").isNotNull() & (F.col("m").isNull() | F.col("m.error").isNotNull())
        has_doc = F.coalesce(F.col("doc_landed").isNotNull() & (F.col("doc_url") == url), F.lit(False))
        missing = F.col("meta_landed").isNull() | (~meta_error & ~has_doc)
        raw = F.col("content").cast("string")
        utf8_ok = F.is_valid_utf8(raw)
        text = F.when(has_doc & utf8_ok, raw)
        grid = F.col("grid")
        return _doc(
            j.withColumn("grid", csv_records(text)),
            kind=F.lit("csv"),
            target=F.lit("price"),
            missing=missing,
            error=meta_error,
            code=F.col("m.error.code"),
            bad_utf8=has_doc & ~meta_error & ~utf8_ok,
            header=F.get(grid, cfg.csv_preamble),
            grid=grid,
            header_idx=F.lit(cfg.csv_preamble),
        )

    @cached_property
    def price_files(self) -> DataFrame:
        return self.documents.where(F.col("kind").isin("workbook", "csv"))

    @cached_property
    def lookup_sheets(self) -> DataFrame:
        return self.documents.where(F.col("kind") == "lookup_sheet")

    # ------------------------------------------------------------------ as-of dates
    @cached_property
    def first_pricing_day(self) -> DataFrame:
        """Per run: the first surviving PricingDays data row's first cell, as display text."""
        pd_sheet = self.lookup_sheets.where(
            (F.col("target") == "pricing_days") & ~F.col("missing") & ~F.col("error") & F.col("first_row").isNotNull()
        )
        return pd_sheet.select("request_id", F.get(F.col("first_row"), 0).alias("med"))

    @cached_property
    def as_of(self) -> DataFrame:
        """Per run: as_of and its source ('lookup' when the run lists a lookup file, else 'parameter')."""
        has_lookup = self.documents.where(F.col("kind") == "listing").select("request_id", F.lit(True).alias("has_lookup"))
        j = (
            self.landed.runs.select("request_id", F.col("as_of").alias("param"))
            .join(has_lookup, "request_id", "left")
            .join(self.first_pricing_day, "request_id", "left")
        )
        out = j.select(
            "request_id",
            F.when(F.col("has_lookup"), F.col("med")).otherwise(F.col("param")).alias("as_of"),
            F.when(F.col("has_lookup"), F.lit("lookup")).otherwise(F.lit("parameter")).alias("source"),
        )
        return self._shared("as_of", lambda: out, ALL_RESPONSES)

    # ------------------------------------------------------------------ validation
    @cached_property
    def validation(self) -> DataFrame:
        """One row per run: request_id, valid, reasons (sorted, distinct)."""
        cfg = self.cfg
        m = self.manifested
        run_reasons = m.select(
            "request_id",
            F.array(
                F.when(~F.col("json_ok"), F.lit("bad_json")),
                F.when(F.col("json_ok") & ~F.col("entry_ok"), F.lit("bad_entry")),
            ).alias("reasons"),
        )
        d = self.documents
        kind = F.col("kind")
        usable = ~F.col("missing") & ~F.col("error") & ~F.coalesce(F.col("bad_utf8"), F.lit(False))
        price = kind.isin("workbook", "csv")
        names = F.col("sheet_names")
        lacks_sheet = ~(F.array_contains(names, cfg.pricing_days_sheet) & F.array_contains(names, cfg.exclusions_sheet))
        doc_reasons = d.select(
            "request_id",
            F.array(
                F.when(price & F.col("type").isNull(), F.lit("bad_type")),
                F.when(F.col("missing"), F.lit("missing_response")),
                F.when(F.col("error"), F.lit("error_response")),
                F.when(price & F.col("bad_utf8"), F.lit("bad_utf8")),
                F.when(price & usable & F.col("width_bad"), F.lit("bad_width")),
                F.when(price & usable & (F.col("n_kept") == 0), F.lit("no_data")),
                F.when((kind == "listing") & usable & lacks_sheet, F.lit("missing_sheet")),
            ).alias("reasons"),
        )
        price_runs = self.files.where(F.col("route").isin("workbook", "csv")).select("request_id").distinct()
        as_of_reasons = price_runs.join(self.as_of, "request_id").select(
            "request_id", F.array(F.when(F.col("as_of").isNull(), F.lit("no_as_of"))).alias("reasons")
        )
        allr = run_reasons.unionByName(doc_reasons).unionByName(as_of_reasons)
        # One row per (run, reason): a run's reasons form a set of at most ten values, so the
        # aggregation stays small however many files a run lists.
        found = allr.select("request_id", F.explode(F.array_compact("reasons")).alias("reason"))
        per_run = found.groupBy("request_id").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
        runs = self.landed.runs.select("request_id").join(per_run, "request_id", "left")
        reasons = F.coalesce(F.col("reasons"), F.array().cast("array<string>"))
        out = runs.select("request_id", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))
        return self._shared("validation", lambda: out, ALL_RESPONSES)

    @cached_property
    def valid_runs(self) -> DataFrame:
        """Valid runs with their as-of date and order columns.

        Written out, so that its size is known before documents are joined: these are shuffled only
        if there are too many runs to send to every task.
        """
        v = self.validation.where("valid").select("request_id")
        runs = self.landed.runs.select("request_id", "requested_at")
        out = v.join(runs, "request_id").join(self.as_of.select("request_id", "as_of"), "request_id")
        return self._shared("valid-runs", lambda: out, ALL_RESPONSES, durable=True)

    # ------------------------------------------------------------------ clean rows
    @cached_property
    def clean_price_rows(self) -> DataFrame:
        """Every clean, tagged price row of every valid run: request_id, file_name, route, 9 + 2 columns."""
        files = self.price_files.select("request_id", "file_name", "route", "type", "kept")
        j = files.join(self.valid_runs.select("request_id", "as_of"), "request_id")
        rows = j.select("request_id", "file_name", "route", "type", "as_of", F.explode("kept").alias("cells"))
        return rows.select(
            "request_id",
            "file_name",
            "route",
            *[F.col("cells")[i].alias(c) for i, c in enumerate(PRICE_COLUMNS)],
            F.col("type").alias("Type"),
            F.col("as_of").alias("DateAsOf"),
        )

    @cached_property
    def lookup_batches(self) -> DataFrame:
        """Per run and lookup table: the cleaned, distinct rows (first occurrence first)."""
        return self.lookup_sheets.where(~F.col("missing") & ~F.col("error")).select(
            "request_id", "item_id", "sheet_name", "target", F.col("kept").alias("rows")
        )

    @cached_property
    def touched_types(self) -> DataFrame:
        """Per run and Type among its price files: from_csv when any CSV file has that Type.

        Written out for the same reason as ``valid_runs``.
        """
        out = (
            self.files.where(F.col("route").isin("workbook", "csv") & F.col("type").isNotNull())
            .groupBy("request_id", "type")
            .agg(F.max(F.col("route") == "csv").alias("from_csv"))
        )
        return self._shared("touched-types", lambda: out, ("run_requests",), durable=True)

    @cached_property
    def lookup_runs(self) -> DataFrame:
        """Valid runs that list a lookup file, with their order columns."""
        return self.valid_runs.join(self.lookup_files.select("request_id"), "request_id")
