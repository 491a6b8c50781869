"""Watching runs until all their documents have landed.

Each run keeps a small state: the documents that it needs and those that have landed. An arriving
response updates the state of its own run only, so the work of a step grows with what arrived and not
with the runs that wait. A listing or an item's metadata adds the documents that it names.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridmill.config import DEFAULT_CONFIG
from gridmill.jobs import first_documents
from gridmill.plans.runs import LISTING_SCHEMA, RUN_COLUMNS, RunPlan, metadata_schema
from gridmill.session import new_work_dir, path_exists
from gridmill.sources.landed import LandedInputs
from gridmill.streaming.runs import STEP_BYTES, drain, run_request_stream

EVENT = "request_id bigint, asked bigint, needs array<string>, landed array<string>, fetched bigint, names array<string>"
STATUS = "request_id bigint, n_needed bigint, n_landed bigint, ready bigint, released boolean"


def _key(*parts: Column | str) -> Column:
    return F.to_json(F.array(*[F.lit(p) if p in ("listing", "metadata", "range", "sheet", "content") else F.col(p) for p in parts]))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response as a stream: the documents that it is (``landed``) and those that it names."""
    cfg = DEFAULT_CONFIG

    def stream(name: str) -> DataFrame:
        path = f"{data_dir.rstrip('/')}/{name}.parque"
        schema = spark.read.parquet(f"{path}t").schema
        return spark.readStream.schema(schema).option("maxBytesPerTrigger", STEP_BYTES).parquet(f"{path}[t]")

    def event(rows: DataFrame, keys: Column, names: Column) -> DataFrame:
        none = F.lit(None)
        return rows.select(
            "request_id", none.cast("bigint").alias("asked"), none.cast("array<string>").alias("needs"),
            keys.alias("landed"), F.unix_micros("fetched_at").alias("fetched"), names.cast("array<string>").alias("names"),
        )

    listings = stream("sheet_listings").withColumn("d", F.from_json("body", LISTING_SCHEMA))
    sheets = F.when(F.col("d.error").isNull(), F.transform("d.value.name", lambda n: F.to_json(F.array(F.lit("sheet"), F.col("item_id"), n))))
    items = stream("item_metadata").withColumn("url", F.from_json("body", metadata_schema(cfg))[cfg.download_field])
    ranges = stream("sheet_ranges")
    as_range = F.when(F.col("sheet_name") == cfg.price_sheet, _key("range", "item_id"))
    return (
        event(listings, F.array(_key("listing", "item_id")), sheets)
        .unionByName(event(items, F.array(_key("metadata", "item_id")), F.when(F.col("url").isNotNull(), F.array(_key("content", "item_id", "url")))))
        .unionByName(event(ranges, F.array_compact(F.array(_key("sheet", "item_id", "sheet_name"), as_range)), F.lit(None)))
        .unionByName(event(stream("csv_files"), F.array(_key("content", "item_id", "download_url")), F.lit(None)))
    )


def _follow(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one run's state up to date and report where it stands."""
    run = json.loads(state.get[0]) if state.exists else {"asked": None, "needs": [], "names": {}, "landed": {}, "released": False}
    for row in (row for frame in frames for row in frame.itertuples()):
        if row.needs is not None:
            run["asked"], run["needs"] = int(row.asked), list(row.needs)
        for document in row.landed if row.landed is not None else ():
            run["landed"][document] = int(row.fetched)
            if row.names is not None:
                run["names"][document] = list(row.names)
    if run["asked"] is not None:
        needed = {*run["needs"], *(name for first in run["needs"] for name in run["names"].get(first, ()))}
        times = [run["landed"][document] for document in needed if document in run["landed"]]
        ready = max([run["asked"], *times]) if len(times) == len(needed) else None
        released = ready is not None and not run["released"]
        run["released"] |= released
        status = {"request_id": [key[0]], "n_needed": [len(needed)], "n_landed": [len(times)], "ready": pd.array([ready], "Int64"), "released": [released]}
        yield pd.DataFrame(status)
    state.update((json.dumps(run),))


def follow_runs(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Take in all run requests and responses that have arrived; returns every status reported so far.

    A status has ``step``, the order of reports, and ``released``, true once for each run: when its last
    document landed. Called again with the same ``work_dir``, it goes on with what has arrived since.
    """
    needs_dir, status_dir = f"{work_dir}/needs", f"{work_dir}/status"

    def write_needs(batch: DataFrame, batch_id: int) -> None:
        plan = RunPlan(LandedInputs(spark, data_dir, runs=batch.select(*RUN_COLUMNS)))
        first = first_documents(plan).groupBy("request_id").agg(F.collect_set(F.to_json(F.array("kind", "item_id"))).alias("needs"))
        rows = batch.select("request_id", F.unix_micros("requested_at").alias("asked")).join(first, "request_id", "left")
        rows.withColumn("needs", F.coalesce("needs", F.array().cast("array<string>"))).write.mode("overwrite").parquet(f"{needs_dir}/step={batch_id}")
        plan.release()

    def write_status(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{status_dir}/step={batch_id}")

    drain(run_request_stream(spark, data_dir), write_needs, f"{work_dir}/requests")
    events = _responses(spark, data_dir)
    if path_exists(spark, needs_dir):
        runs = spark.readStream.schema("request_id bigint, asked bigint, needs array<string>, step bigint").parquet(needs_dir).drop("step")
        events = runs.unionByName(events, allowMissingColumns=True).select(*events.columns)
        status = events.groupBy("request_id").applyInPandasWithState(_follow, STATUS, "run string", "update", GroupStateTimeout.NoTimeout)
        drain(status, write_status, f"{work_dir}/responses", "update")
    schema = f"{STATUS}, step bigint"
    return spark.read.schema(schema).parquet(status_dir) if path_exists(spark, status_dir) else spark.createDataFrame([], schema)


def stream_run_readiness(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Where every run stands: its documents, how many have landed, and when the last one did."""
    reports = follow_runs(spark, data_dir, work_dir or new_work_dir(spark, "readiness"))
    last = reports.groupBy("request_id").agg(F.max_by(F.struct("n_needed", "n_landed", "ready"), "step").alias("s"))
    return last.select("request_id", "s.n_needed", "s.n_landed", F.timestamp_micros("s.ready").alias("ready_at"))
