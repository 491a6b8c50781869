"""Jobs that check what loads did to the stored tables and how well the inputs fit together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.config import STORED_PRICE_COLUMNS
from gridmill.operators.components import connected_components
from gridmill.operators.grid import dispatch_targets
from gridmill.plans.responses import landed_range_grids
from gridmill.plans.runs import RunPlan
from gridmill.plans.state import FinalState, Ingest, row_fingerprint
from gridmill.reports import month_of, stored_rows
from gridmill.session import new_work_dir, write_table
from gridmill.sinks.versions import VersionedStore
from gridmill.sources.landed import LandedInputs

#: Price Types that every desk is expected to load for a month end.
EXPECTED_TYPES = ("Pre", "Day1", "Day2", "Post")

#: Size of a sketch of distinct values: 2**13 counters, which err by about one percent.
SKETCH_BITS = 13


def _plan(spark: SparkSession, data_dir: str) -> RunPlan:
    return RunPlan(LandedInputs(spark, data_dir))


def _loads(plan: RunPlan) -> tuple[DataFrame, Window]:
    """Every load of a Type by a valid run, and the order in which a Type was loaded."""
    runs = plan.valid_runs.select("request_id", "requested_at")
    return plan.touched_types.select("request_id", F.col("type").alias("Type")).join(runs, "request_id"), Window.partitionBy("Type").orderBy("requested_at", "request_id")


def price_changes_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price rows that each run added to and removed from the stored table, with numbers of copies.

    A Type holds a load's rows until the next load of that Type. So each row counts once for the run that
    stored it and once, negatively, for the run that replaced it; what was there before and after cancels out.
    """
    plan = _plan(spark, data_dir)
    loads, order = _loads(plan)
    loads = loads.select("request_id", "Type", F.lead("request_id").over(order).alias("next"), F.lag("request_id").over(order).isNull().alias("is_first"))
    added = F.struct(F.col("request_id").alias("run"), F.lit(1).alias("change"))
    removed = F.struct(F.col("next").alias("run"), F.lit(-1).alias("change"))
    loaded = stored_rows(plan).join(loads, ["request_id", "Type"]).select(*STORED_PRICE_COLUMNS, F.explode(F.array(added, removed)).alias("at"))
    before = plan.landed.price_store.join(loads.where("is_first").select("Type", F.col("request_id").alias("next")), "Type")
    changes = loaded.unionByName(before.select(*STORED_PRICE_COLUMNS, removed.alias("at"))).where("at.run is not null")
    totals = changes.groupBy(F.col("at.run").alias("request_id"), *STORED_PRICE_COLUMNS).agg(F.sum("at.change").alias("change"))
    return totals.where("change != 0")


def load_changes(plan: RunPlan) -> DataFrame:
    """Every load with its rows in the stored table, and whether these equal what was there: request_id, Type, n_rows, unchanged.

    Whole partitions are compared by fingerprints that don't depend on the order of rows.
    """
    loads, order = _loads(plan)
    prints = stored_rows(plan).groupBy("request_id", "Type").agg(row_fingerprint().alias("print"))
    before = plan.landed.price_store.groupBy("Type").agg(row_fingerprint().alias("stored"))
    rows = loads.join(prints, ["request_id", "Type"]).join(before, "Type", "left")
    previous = F.coalesce(F.lag("print").over(order), F.when(F.row_number().over(order) == 1, F.col("stored")))
    rows = rows.withColumn("previous", previous)
    return rows.select("request_id", "Type", F.col("print.n_rows").alias("n_rows"), F.coalesce(F.col("print") == F.col("previous"), F.lit(False)).alias("unchanged"))


def unchanged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs without rewriting partitions that stay the same, and tell for every load whether it brought anything new."""
    plan = _plan(spark, data_dir)
    job = Ingest(plan, VersionedStore(spark, new_work_dir(spark, "unchanged-loads")), keep_unchanged=True)
    job.seed()
    job.apply()
    return load_changes(plan)


def _shortened(code: Column) -> Column:
    """The code itself and all codes that lack one of its characters."""
    without = lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code)))
    return F.array_distinct(F.concat(F.array(code), F.transform(F.sequence(F.lit(1), F.length(code)), without)))


def near_codes(codes: DataFrame, others: DataFrame) -> DataFrame:
    """All pairs (code, other) exactly one inserted, deleted or replaced character apart.

    Two such codes are equal once each has lost at most one character. Both inputs have one column of
    distinct, non-empty codes.
    """
    a, b = codes.toDF("code"), others.toDF("other")
    pairs = a.withColumn("short", F.explode(_shortened(F.col("code")))).join(b.withColumn("short", F.explode(_shortened(F.col("other")))), "short")
    return pairs.select("code", "other").distinct().where(F.levenshtein("code", "other") == 1)


def unpriced_trader_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped security codes that no price row has ever had, with the priced codes one edit away."""
    plan = _plan(spark, data_dir)
    loaded = plan.lookup_batches.where("target = 'traders'").join(plan.valid_runs.select("request_id"), "request_id", "left_semi")
    loaded = loaded.select(F.explode("rows").alias("cells")).select(F.col("cells")[0].alias("Sycode"), F.col("cells")[1].alias("Trader"))
    mapped = plan.landed.trader_store.select("Sycode", "Trader").union(loaded).where("Sycode != ''")
    priced = plan.landed.price_store.select("GenevaSycode").union(plan.clean_price_rows.select("GenevaSycode")).where("GenevaSycode != ''").distinct()
    unpriced = mapped.join(priced, F.col("Sycode") == F.col("GenevaSycode"), "left_anti")
    traders = F.sort_array(F.collect_set(F.when(F.col("Trader") != "", F.col("Trader"))))
    unpriced = write_table(unpriced.groupBy("Sycode").agg(traders.alias("traders")), "unpriced-codes")
    near = near_codes(unpriced.select("Sycode"), priced)
    return unpriced.join(near, F.col("Sycode") == F.col("code"), "left").select("Sycode", F.col("other").alias("priced_code"), "traders")


def trader_sheet_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the content of each trader sheet candidate fits the stored trader mapping and the stored exclusions.

    A fit is the share of a column's distinct values that the stored column has, averaged over both columns.
    """
    plan = _plan(spark, data_dir)
    names = plan.listings.where("status = 'ok'").join(plan.valid_runs.select("request_id"), "request_id", "left_semi")
    fed = F.filter("targets", lambda t: t["target"] == "traders")
    candidates = names.select("request_id", "item_id", fed.alias("fed"), F.explode(F.array_distinct("sheet_names")).alias("sheet_name"))
    fixed = [plan.cfg.pricing_days_sheet, plan.cfg.exclusions_sheet]
    candidates = candidates.where(~F.col("sheet_name").isin(fixed)).withColumn("loaded", F.exists("fed", lambda t: t["sheet_name"] == F.col("sheet_name")))
    grids = landed_range_grids(plan.landed).where("b.error is null and b.values is not null")
    sheets = candidates.join(grids, ["request_id", "item_id", "sheet_name"])
    value = lambda column: F.array_distinct(F.filter(F.transform("rows", lambda r: F.get(r, column)), lambda v: v != ""))
    sheets = sheets.withColumn("rows", F.slice("b.values", 2, F.greatest(F.size("b.values"), F.lit(1))))
    sheets = write_table(sheets.select("request_id", "sheet_name", "loaded", *[value(i).alias(f"column_{i}") for i in (0, 1)]), "trader-sheets")
    stored = []
    for table, columns in (("traders", plan.landed.trader_store.select("Sycode", "Trader")), ("exclusions", plan.landed.exclusion_store.select("GenevaSycode", "Reason"))):
        stored += [columns.select(F.lit(i).alias("column"), F.col(c).alias("value"), F.lit(table).alias("table")) for i, c in enumerate(columns.columns)]
    known = stored[0].union(stored[1]).union(stored[2]).union(stored[3]).groupBy("column", "value").agg(F.collect_set("table").alias("tables"))
    cells = sheets.select("request_id", "sheet_name", F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"column_{i}").alias("values")) for i in (0, 1)])).alias("c"))
    cells = cells.select("request_id", "sheet_name", "c.column", F.explode("c.values").alias("value")).join(known, ["column", "value"], "left")
    share = lambda table: F.avg(F.coalesce(F.array_contains("tables", table), F.lit(False)).cast("int"))
    fits = cells.groupBy("request_id", "sheet_name", "column").agg(*[share(t).alias(t) for t in ("traders", "exclusions")])
    fits = fits.groupBy("request_id", "sheet_name").agg(*[(F.sum(t) / 2).alias(f"{t}_fit") for t in ("traders", "exclusions")])
    rows = sheets.select("request_id", "sheet_name", "loaded").join(fits, ["request_id", "sheet_name"], "left").fillna(0.0, ["traders_fit", "exclusions_fit"])
    best = F.when(F.greatest("traders_fit", "exclusions_fit") > 0, F.when(F.col("traders_fit") >= F.col("exclusions_fit"), "traders").otherwise("exclusions"))
    return rows.withColumn("best_fit", best)


def summarise_securities(plan: RunPlan) -> DataFrame:
    """A small sketch of the securities in each run's clean price rows: request_id, month, securities."""
    runs = plan.landed.runs.select("request_id", month_of(F.col("requested_at")).alias("month"))
    sketches = plan.clean_price_rows.groupBy("request_id").agg(F.hll_sketch_agg("GenevaSycode", SKETCH_BITS).alias("securities"))
    return runs.join(sketches, "request_id", "left")


def count_per_period(summaries: DataFrame) -> DataFrame:
    """Distinct securities of every span of months, from the stored summaries of ``summarise_securities`` alone."""
    # A run without price rows has no sketch.
    months = summaries.where("securities is not null").groupBy("month").agg(F.hll_union_agg("securities").alias("securities"))
    months = write_table(months, "month-summaries")
    span = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    starts = span.select("last", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("first_month"))
    spans = starts.select("first_month", F.explode(F.expr("sequence(first_month, last, interval 1 month)")).alias("last_month"))
    held = spans.join(months, F.col("month").between(F.col("first_month"), F.col("last_month")), "left")
    count = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("securities")), F.lit(0))
    return held.groupBy("first_month", "last_month").agg(count.cast("bigint").alias("n_securities"))


def securities_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different securities were priced in any span of months."""
    return count_per_period(write_table(summarise_securities(_plan(spark, data_dir)), "security-summaries"))


def month_end_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month end of the pricing calendar, desk and expected Type: how many of the desk's runs loaded it."""
    plan = _plan(spark, data_dir)
    runs = plan.landed.runs.select("request_id", "requested_at", "desk")
    loads = plan.clean_price_rows.select("request_id", "Type", F.col("DateAsOf").alias("MEDate")).distinct().join(runs, "request_id")
    counts = loads.groupBy("MEDate", "desk", "Type").agg(
        F.count(F.lit(1)).alias("n_runs"), F.max_by("request_id", F.struct("requested_at", "request_id")).alias("last_request_id")
    )
    days = FinalState(plan).lookups.where("target = 'pricing_days'").select(F.col("cells")[0].alias("MEDate")).where("MEDate != ''").distinct()
    # The report lists every combination, so its size is the product of month ends and desks.
    cells = days.crossJoin(runs.select("desk").distinct()).select("*", F.explode(F.array(*map(F.lit, EXPECTED_TYPES))).alias("Type"))
    return cells.join(counts, ["MEDate", "desk", "Type"], "left").fillna(0, ["n_runs"])


def standing_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For how many runs, and since when, each desk's current marks of a security have stood unchanged."""
    plan = _plan(spark, data_dir)
    key, run = ["desk", "GenevaSycode", "Type"], F.struct("requested_at", "request_id")
    rows = stored_rows(plan).join(plan.landed.runs.select("request_id", "requested_at", "desk"), "request_id")
    series = rows.groupBy(*key, "requested_at", "request_id").agg(F.sort_array(F.collect_set("AGMark")).alias("marks"))
    current = F.last("marks").over(Window.partitionBy(*key).orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    series = series.withColumn("current", current)
    broken = F.max(F.when(F.col("marks") != F.col("current"), run)).over(Window.partitionBy(*key))
    standing = series.withColumn("broken", broken).where(F.col("broken").isNull() | (run > F.col("broken")))
    return standing.groupBy(*key).agg(F.first("marks").alias("marks"), F.count(F.lit(1)).alias("n_runs"), F.min("requested_at").alias("since"))


def security_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities as groups of codes, CUSIPs and ISINs that price rows link, directly or through other rows."""
    plan = _plan(spark, data_dir)
    columns = {"codes": "GenevaSycode", "cusips": "CUSIP", "isins": "ISIN"}
    rows = plan.landed.price_store.select(*columns.values()).union(plan.clean_price_rows.select(*columns.values()))
    # Equal rows count once; their ids stand for the row in the graph of names.
    rows = rows.groupBy(*columns.values()).agg(F.count(F.lit(1)).alias("n"))
    names = F.array_compact(F.array(*[F.when(F.col(c) != "", F.concat(F.lit(f"{i}:"), c)) for i, c in enumerate(columns.values())]))
    rows = write_table(rows.withColumn("names", names).where(F.size("names") > 0), "security-names")
    links = rows.select(F.col("names")[0].alias("a"), F.explode("names").alias("b"))
    groups = connected_components(links)
    # A name that occurs alone has no link.
    found = rows.join(groups, F.col("names")[0] == F.col("node"), "left").withColumn("component", F.coalesce("component", F.col("names")[0]))
    values = [F.sort_array(F.collect_set(F.when(F.col(c) != "", F.col(c)))).alias(name) for name, c in columns.items()]
    return found.groupBy("component").agg(*values, F.sum("n").alias("n_rows")).drop("component")
