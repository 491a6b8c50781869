"""Jobs over all loads of the price desks: histories, month-end tables, sheets per trader, mark gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.config import PRICE_COLUMNS, STORED_PRICE_COLUMNS
from gridmill.plans.runs import RunPlan
from gridmill.plans.state import FinalState, winners
from gridmill.session import new_work_dir
from gridmill.sources.landed import LandedInputs

#: Price columns that a desk's own mark is compared with.
MARK_SOURCES = ("IDC", "PD", "AvgBrokerPX")


def _plan(spark: SparkSession, data_dir: str) -> RunPlan:
    return RunPlan(LandedInputs(spark, data_dir))


def _marked_rows(plan: RunPlan) -> DataFrame:
    """Clean price rows with ``stored``: false for workbook rows that the same run's CSV rows replace."""
    types = plan.touched_types.select("request_id", F.col("type").alias("Type"), "from_csv")
    rows = plan.clean_price_rows.join(types, ["request_id", "Type"], "left")
    return rows.withColumn("stored", ~((F.col("route") == "workbook") & F.coalesce("from_csv", F.lit(False)))).drop("from_csv")


def stored_rows(plan: RunPlan) -> DataFrame:
    """The price rows that each run put into the stored table."""
    return _marked_rows(plan).where("stored")


def price_history_per_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean price row with its run, numbered per security in run order.

    Runs are numbered over distinct (security, run) pairs, so a security that most rows carry
    (such as the empty code) still sorts no more than one row for each run.
    """
    plan = _plan(spark, data_dir)
    rows = _marked_rows(plan)
    runs = plan.landed.runs.select("request_id", "requested_at", "desk")
    order = Window.partitionBy("GenevaSycode").orderBy("requested_at", "request_id")
    numbered = (
        rows.select("GenevaSycode", "request_id")
        .distinct()
        .join(runs, "request_id")
        .withColumn("run_no", F.row_number().over(order).cast("bigint"))
    )
    return rows.join(numbered, ["GenevaSycode", "request_id"]).select(
        "GenevaSycode", "run_no", "request_id", "requested_at", "desk", "file_name", "route", "stored", *PRICE_COLUMNS[1:], "Type", "DateAsOf"
    )


def month_of(time: Column) -> Column:
    """The first day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int")), "MM")


def price_table_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table as it stood at the end of each month from the first run to the last.

    Each Type partition holds one run's rows for a stretch of months: from the month in which that
    run was the last to load it until the next such month. So rows are joined to stretches, and no
    month is replayed.
    """
    plan = _plan(spark, data_dir)
    span = plan.landed.runs.agg(month_of(F.min("requested_at")).alias("from"), month_of(F.max("requested_at")).alias("to")).first()
    if span["to"] is None:
        return plan.landed.price_store.where("false").select(F.lit(None).cast("date").alias("month_end"), *STORED_PRICE_COLUMNS)
    first, last = (F.lit(span[k]).cast("date") for k in ("from", "to"))
    loads = plan.touched_types.join(plan.valid_runs.select("request_id", "requested_at"), "request_id")
    per_month = winners(loads.withColumn("unit", F.struct(F.col("type").alias("Type"), month_of(F.col("requested_at")).alias("month"))))
    later = F.lead("month").over(Window.partitionBy("Type").orderBy("month"))
    held = per_month.select("unit.*", "request_id", F.when(F.col("from_csv"), "csv").otherwise("workbook").alias("route"))
    held = held.withColumn("until", F.coalesce(F.add_months(later, -1), last))
    months = lambda start, end: F.explode(F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))).alias("month")
    fresh = plan.clean_price_rows.join(
        held.select("request_id", "Type", "route", months(F.col("month"), F.col("until"))), ["request_id", "Type", "route"]
    )
    begun = held.groupBy("Type").agg(F.min("month").alias("begun"))
    before = plan.landed.price_store.join(begun, "Type", "left")
    before = before.select(*STORED_PRICE_COLUMNS, months(first, F.coalesce(F.add_months("begun", -1), last)))
    rows = fresh.select("month", *STORED_PRICE_COLUMNS).unionByName(before)
    return rows.select(F.last_day("month").alias("month_end"), *STORED_PRICE_COLUMNS)


def price_sheets_per_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current price rows of each trader's securities, written in one folder per trader.

    Rows of securities without a trader, or without a code, have Trader ``''``.
    """
    state = FinalState(_plan(spark, data_dir))
    mapping = (
        state.lookups.where("target = 'traders'")
        .select(F.col("cells")[0].alias("GenevaSycode"), F.col("cells")[1].alias("Trader"))
        .where("GenevaSycode != '' and Trader != ''")
        .distinct()
    )
    # Rows without a code match nothing; they skip the join, where they would all meet in one task.
    coded = state.prices.where("GenevaSycode != ''").join(mapping, "GenevaSycode", "left")
    sheets = coded.unionByName(state.prices.where("GenevaSycode = ''").withColumn("Trader", F.lit("")))
    sheets = sheets.select(F.coalesce("Trader", F.lit("")).alias("Trader"), *STORED_PRICE_COLUMNS)
    path = new_work_dir(spark, "trader-sheets")
    # The folder's name repeats the column, since a folder can't carry an empty name exactly.
    sheets.withColumn("sheet", F.col("Trader")).write.partitionBy("sheet").parquet(path)
    kinds = ", ".join(f"{c} string" for c in (*sheets.columns, "sheet"))
    return spark.read.schema(kinds).parquet(path).drop("sheet")


def mark_gaps_per_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each desk's marks lie from vendor and broker prices in the same rows, per Type and source."""
    plan = _plan(spark, data_dir)
    rows = stored_rows(plan).join(plan.landed.runs.select("request_id", "desk"), "request_id")
    number = lambda c: F.when(c.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), c).cast("double")
    sources = F.explode(F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("price")) for s in MARK_SOURCES]))
    pairs = rows.select("desk", "Type", "AGMark", sources.alias("other"))
    gap = F.abs(number(F.col("AGMark")) - number(F.col("other.price")))
    return (
        pairs.select("desk", "Type", "other.source", gap.alias("gap"))
        .groupBy("desk", "Type", "source")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("gap").alias("n_compared"), F.median("gap").alias("median_gap"), F.max("gap").alias("max_gap"))
    )
