"""Structured Streaming over run requests.

Run requests arrive as Parquet files, in a single file or in a table's folder. Routing is
stateless (each run's manifest is decoded inside its row), so it streams straight into Parquet.
Loads need the response tables, which keep landing after a run is requested. So every micro-batch
records the runs it has seen, and a run is handled in the first step that finds all its responses.
A run that waits changes nothing and may wait for as long as it takes.

Each step writes what it has handled into its own folder, so a step that is repeated after a stop
replaces its own record and every run counts once. Applying runs is order-guarded (see
``gridmill.plans.state``), so runs that become ready out of order still leave the stored tables as
a run-by-run replay would.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.operators.manifest import manifest_files, with_manifest
from gridmill.plans.runs import ALL_RESPONSES, RUN_COLUMNS, RunPlan
from gridmill.plans.state import Ingest
from gridmill.session import input_listing, new_work_dir, path_exists
from gridmill.sinks.versions import PRICES, VersionedStore
from gridmill.sources.landed import LandedInputs

#: Each micro-batch reads the response tables, so files that have arrived are taken together up to this size.
STEP_BYTES = 1 << 30

RUN_SCHEMA = (
    "request_id bigint, desk string, business_date date, requested_at timestamp, attempt int, input1 string, as_of string"
)


def run_request_stream(spark: SparkSession, data_dir: str, table: str = "run_requests") -> DataFrame:
    """The run-request table read as a file stream.

    The bracket makes the path a pattern: a file stream only accepts a single file that way, and a
    table's folder matches as well.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parque[t]"
    return spark.readStream.schema(RUN_SCHEMA).option("maxBytesPerTrigger", STEP_BYTES).parquet(path)


def drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], work_dir: str, mode: str = "append") -> None:
    """Pass every available micro-batch to ``handle``; progress is kept in ``work_dir``."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", f"{work_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_manifest_routing(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Route manifest files as run requests arrive; returns the routed files written so far.

    All entries of a run arrive in one row, so each micro-batch is routed on its own and
    written to its own folder: a batch replayed after a restart overwrites its own output,
    and each run's rows appear once.
    """
    work_dir = work_dir or new_work_dir(spark, "routing")
    out = f"{work_dir}/routed"
    schema = "request_id bigint, file_name string, item_id string, pos int, route string, batch bigint"

    def route(batch: DataFrame, batch_id: int) -> None:
        files = manifest_files(with_manifest(batch.select(*RUN_COLUMNS)))
        files.select("request_id", "file_name", "item_id", "pos", "route").write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}"
        )

    drain(run_request_stream(spark, data_dir), route, work_dir)
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).parquet(out).drop("batch")


class RunStream:
    """Hands each run on once, in the first step in which all its responses have landed.

    ``seen/step=<name>`` holds the runs that a step brought, ``done/step=<name>`` what it handled:
    rows with a request_id and the columns of ``done_schema``. A run is waiting if no other step
    has handled it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str, done_schema: str = "request_id bigint"):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir
        self.done_schema = done_schema
        self._looked_at: tuple | None = None

    def _responses(self) -> tuple:
        """A fingerprint of the responses that have landed."""
        landed = LandedInputs(self.spark, self.data_dir)
        return input_listing(self.spark, [landed.path(t) for t in ALL_RESPONSES if t != "run_requests"])

    def _steps(self, kind: str, schema: str) -> DataFrame:
        path = f"{self.work_dir}/{kind}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{schema}, step string")
        return self.spark.read.schema(f"{schema}, step string").parquet(path)

    @property
    def done(self) -> DataFrame:
        """Everything handled so far."""
        return self._steps("done", self.done_schema).drop("step")

    def step(self, name: str, batch: DataFrame | None, handle: Callable[[RunPlan, DataFrame], DataFrame]) -> None:
        """Take in the runs of ``batch`` and call ``handle(plan, ready)`` for all runs that are ready.

        ``ready`` has request_id and requested_at; ``handle`` returns the rows to record, at least
        one for each ready run.
        """
        if batch is not None:
            batch.select(*RUN_COLUMNS).write.mode("overwrite").parquet(f"{self.work_dir}/seen/step={name}")
        self._looked_at = self._responses()
        handled = self._steps("done", self.done_schema).where(F.col("step") != name).select("request_id")
        seen = self._steps("seen", RUN_SCHEMA).select(*RUN_COLUMNS).dropDuplicates(["request_id"])
        runs = seen.join(handled, "request_id", "left_anti").checkpoint(eager=True)
        plan = RunPlan(LandedInputs(self.spark, self.data_dir, runs=runs))
        late = plan.validation.where(F.array_contains("reasons", "missing_response")).select("request_id")
        ready = runs.join(late, "request_id", "left_anti").select("request_id", "requested_at")
        handle(plan, ready).write.mode("overwrite").parquet(f"{self.work_dir}/done/step={name}")
        plan.release()

    def drain(self, handle: Callable[[RunPlan, DataFrame], DataFrame]) -> None:
        """Handle all available run requests, then look once more at the runs that still wait if responses have landed since."""
        drain(run_request_stream(self.spark, self.data_dir), lambda batch, i: self.step(f"batch-{i}", batch, handle), self.work_dir)
        if self._looked_at != self._responses():
            self.step(f"again-{uuid.uuid4().hex[:12]}", None, handle)


def stream_run_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply runs to the stored tables as they arrive; returns the price table at the end.

    Called again with the same ``work_dir``, it goes on with new run requests and with runs whose
    responses have landed since.
    """
    work_dir = work_dir or new_work_dir(spark, "stream-ingest")
    store = VersionedStore(spark, f"{work_dir}/tables")
    Ingest(RunPlan(LandedInputs(spark, data_dir)), store).seed()

    def apply(plan: RunPlan, ready: DataFrame) -> DataFrame:
        Ingest(plan, store).apply_block(ready)
        return ready.select("request_id")

    RunStream(spark, data_dir, work_dir).drain(apply)
    return store.scan(PRICES)


def stream_price_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running counts of clean price rows per Type (rows and contributing runs) over the stream."""
    work_dir = work_dir or new_work_dir(spark, "stream-counts")
    stream = RunStream(spark, data_dir, work_dir, "request_id bigint, Type string, n bigint")

    def count(plan: RunPlan, ready: DataFrame) -> DataFrame:
        per_run = plan.clean_price_rows.groupBy("request_id", "Type").agg(F.count(F.lit(1)).alias("n"))
        # A run without price rows leaves one row without a count.
        return ready.select("request_id").join(per_run, "request_id", "left")

    stream.drain(count)
    counts = stream.done.where("n is not null")
    return counts.groupBy("Type").agg(F.sum("n").cast("bigint").alias("n_rows"), F.count_distinct("request_id").alias("n_runs"))
