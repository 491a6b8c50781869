"""Applying runs to the stored tables, in run order, as few writes as possible.

Replaying runs one by one is "last writer wins" per stored unit: a ``Type`` partition of the
price table ends up holding the rows of the last valid run (in requested_at order, ties by
request_id) that loads that Type, and the three lookup tables hold the rows of the last valid
run with a lookup file. Invalid runs change nothing. So a whole block of runs collapses into
one new version of the stored tables, and the result equals a run-by-run replay.

Every change is guarded by the order of the run that last wrote the unit (a small ``writers``
table), so applying a run again, or applying an older run after a newer one, changes nothing.
That makes restarts and streams of runs (which may become ready out of order) safe: a block
that was cut short has changed nothing and is applied again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.config import LOOKUP_COLUMNS, STORED_PRICE_COLUMNS
from gridmill.plans.runs import RunPlan
from gridmill.session import write_table
from gridmill.sinks.versions import PRICES, VersionedStore

WRITERS = "writers"  # unit ('price:<Type>' or 'lookup'), request_id, requested_at
APPLIED = "applied_runs"  # request_id, requested_at, valid: progress of the run-by-run ingest
WITHDRAWN = "withdrawn_runs"  # request_id of runs that were taken back
WRITERS_SCHEMA = "unit string, request_id bigint, requested_at timestamp"
APPLIED_SCHEMA = "request_id bigint, requested_at timestamp, valid boolean"
LOOKUP_UNIT = "lookup"
PRICE_UNIT_PREFIX = "price:"


def winners(candidates: DataFrame, unit_col: str = "unit") -> DataFrame:
    """Per unit, the candidate with the largest (requested_at, request_id)."""
    best = F.max_by(F.struct(*[c for c in candidates.columns if c != unit_col]), F.struct("requested_at", "request_id"))
    return candidates.groupBy(unit_col).agg(best.alias("w")).select(unit_col, "w.*")


def row_fingerprint() -> Column:
    """An aggregate that two sets of price rows share if they hold the same rows equally often, in any order."""
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *STORED_PRICE_COLUMNS).cast("decimal(20,0)"))
    return F.struct(F.count(F.lit(1)).alias("n_rows"), total(1).alias("first"), total(2).alias("second"))


class FinalState:
    """The stored tables after all runs, computed relationally without writing anything."""

    def __init__(self, plan: RunPlan):
        self.plan = plan

    @cached_property
    def price_writers(self) -> DataFrame:
        """Per Type loaded by any valid run: the last such run and whether its CSV files win."""
        t = self.plan.touched_types.join(self.plan.valid_runs.select("request_id", "requested_at", "as_of"), "request_id")
        return write_table(winners(t.withColumnRenamed("type", "Type"), "Type"), "price-writers")

    @cached_property
    def prices(self) -> DataFrame:
        """The price table after all runs, in stored column order."""
        w = self.price_writers.select(
            "request_id", "Type", F.when(F.col("from_csv"), F.lit("csv")).otherwise(F.lit("workbook")).alias("route")
        )
        fresh = self.plan.clean_price_rows.join(w, ["request_id", "Type", "route"], "left_semi")
        kept = self.plan.landed.price_store.join(self.price_writers.select("Type"), "Type", "left_anti")
        return kept.select(*STORED_PRICE_COLUMNS).unionByName(fresh.select(*STORED_PRICE_COLUMNS))

    @cached_property
    def lookup_writer(self) -> DataFrame:
        """The last valid run with a lookup file (at most one row)."""
        lr = self.plan.lookup_runs.withColumn("unit", F.lit(LOOKUP_UNIT))
        return winners(lr.select("unit", "request_id", "requested_at"), "unit")

    @cached_property
    def lookups(self) -> DataFrame:
        """target, cells of every stored lookup row after all runs."""
        batches = self.plan.lookup_batches.join(self.lookup_writer.select("request_id"), "request_id", "left_semi")
        fresh = batches.select("target", F.explode("rows").alias("cells"))
        stored = self.plan.landed.trader_store.select(
            F.lit("traders").alias("target"), F.array("Sycode", "Trader").alias("cells")
        ).unionByName(
            self.plan.landed.exclusion_store.select(F.lit("exclusions").alias("target"), F.array("GenevaSycode", "Reason").alias("cells"))
        )
        # Stored rows stay only when no valid run wrote the lookup tables (a one-row anti join).
        written = self.lookup_writer.select(F.lit(1).alias("k"))
        stored = stored.withColumn("k", F.lit(1)).join(F.broadcast(written), "k", "left_anti").drop("k")
        return fresh.unionByName(stored)


class Ingest:
    """Run-by-run ingest into a ``VersionedStore``, resumable after a stop.

    ``seed`` copies the stored tables as they were before these runs. ``apply`` takes the runs
    not yet applied in order, in blocks of one ``block_unit`` of requested_at time ('day',
    'week', 'month', 'year'; all pending runs at once by default). For each block it validates
    every input and then changes the lookup tables, the loaded Types of the price table and the
    record of applied runs in one step.

    With ``keep_unchanged`` a Type whose new rows equal the stored ones keeps its files.
    """

    def __init__(self, plan: RunPlan, store: VersionedStore, keep_unchanged: bool = False):
        self.keep_unchanged = keep_unchanged
        self.plan = plan
        self.store = store
        self.spark = plan.spark

    def seed(self) -> None:
        """Fill a new store; one that has tables stays as it is."""
        if self.store.exists(PRICES):
            return
        self.store.commit(
            {
                PRICES: self.plan.landed.price_store,
                **self._first_lookups(),
                WRITERS: self.spark.createDataFrame([], WRITERS_SCHEMA),
                APPLIED: self.spark.createDataFrame([], APPLIED_SCHEMA),
            }
        )

    def _first_lookups(self) -> dict[str, DataFrame]:
        """The lookup tables as they were before all runs."""
        landed = self.plan.landed
        days = ", ".join(f"{c} string" for c in LOOKUP_COLUMNS["pricing_days"])
        return {"traders": landed.trader_store, "exclusions": landed.exclusion_store, "pricing_days": self.spark.createDataFrame([], days)}

    def pending_runs(self) -> DataFrame:
        applied = self.store.scan(APPLIED).select("request_id")
        return self.plan.landed.runs.select("request_id", "requested_at").join(applied, "request_id", "left_anti")

    def apply(self, block_unit: str | None = None, max_blocks: int | None = None) -> int:
        """Apply pending runs in order; returns the number of blocks applied."""
        pending = self.pending_runs().persist()
        block = F.date_trunc(block_unit, "requested_at") if block_unit else F.lit(None).cast("timestamp")
        ranked = pending.withColumn("block", block)
        # One value per block of time: a short list, bounded by the time span of the runs.
        if block_unit:
            blocks = [r.block for r in ranked.select("block").distinct().orderBy("block").collect()]
        else:
            blocks = [None]
        done = 0
        for b in blocks:
            if max_blocks is not None and done >= max_blocks:
                break
            this = ranked.where(F.col("block").isNull() if b is None else (F.col("block") == F.lit(b)))
            self.apply_block(this.select("request_id", "requested_at"))
            done += 1
        pending.unpersist()
        return done

    def apply_block(self, block: DataFrame) -> None:
        """Apply one block of runs: change only units whose last writer in the block is newer than
        the unit's recorded writer, and record the block as applied."""
        block = block.persist()
        prices, replaced = self._price_changes(block)
        lookups, lookup_tables = self._lookup_changes(block)
        marks = block.join(self.plan.validation.select("request_id", "valid"), "request_id", "left")
        marks = marks.select("request_id", "requested_at", F.coalesce("valid", F.lit(False)).alias("valid"))
        self._commit(prices.unionByName(lookups), replaced | lookup_tables, {APPLIED: marks})
        for df in (block, prices, lookups):
            df.unpersist()

    def load_lookups(self) -> None:
        """Replace the lookup tables by those of the last valid run that has any; other tables stay."""
        self._commit(*self._lookup_changes(self.plan.landed.runs))

    def load_prices(self, route: str) -> None:
        """Replace the Types that files of one route (workbook or csv) load, by the last valid run's files.

        Other tables and Types stay. CSV files also replace what workbooks of the same run have loaded.
        """
        self._commit(*self._price_changes(self.plan.landed.runs, route))

    def withdraw(self, runs: DataFrame) -> None:
        """Restore the stored tables as if some runs (request_id) had never been applied, in one step.

        Only what such a run wrote last changes: it goes back to the last remaining run that loads it, else
        to what was there before all runs. Invalid and unknown runs are left out, and so are runs withdrawn
        before. Withdrawn runs still count as applied, so no later call applies them again.
        """
        plan = self.plan
        earlier = self.store.scan(WITHDRAWN) if self.store.exists(WITHDRAWN) else self.spark.createDataFrame([], "request_id bigint")
        withdrawn = plan.valid_runs.join(runs.select("request_id"), "request_id", "left_semi").select("request_id")
        withdrawn = write_table(withdrawn.join(earlier, "request_id", "left_anti"), "withdrawn-runs")
        if withdrawn.isEmpty():
            return
        applied = self.store.scan(APPLIED).where("valid").select("request_id")
        left = applied.join(withdrawn.union(earlier), "request_id", "left_anti")
        recorded = self.store.scan(WRITERS)
        undone = recorded.join(withdrawn, "request_id", "left_semi").select("unit")
        units = {r["unit"] for r in undone.collect()}  # at most one for each Type and one for the lookup tables
        types = {u.removeprefix(PRICE_UNIT_PREFIX) for u in units - {LOOKUP_UNIT}}

        loads = write_table(self._last_loads(left).join(undone, "unit", "left_semi"), "remaining-loads")
        writers = loads.select(*recorded.columns)
        first = plan.landed.price_store.join(undone.join(loads, "unit", "left_anti"), F.concat(F.lit(PRICE_UNIT_PREFIX), "Type") == F.col("unit"), "left_semi")
        replaced = {PRICES: self._loaded_rows(loads).unionByName(first.select(*STORED_PRICE_COLUMNS))} if types else {}
        if LOOKUP_UNIT in units:
            last = self._last_lookup(left).persist()
            replaced |= self._loaded_lookups(last) if last.take(1) else self._first_lookups()
            writers = writers.unionByName(last.select(*recorded.columns))
        if units:
            replaced[WRITERS] = recorded.join(undone, "unit", "left_anti").select(*recorded.columns).unionByName(writers)
        self.store.commit(replaced, {WITHDRAWN: withdrawn}, dropped_types=types)

    def _last_loads(self, runs: DataFrame, route: str | None = None) -> DataFrame:
        """For each Type that valid ones of ``runs`` load, the last such run and the route that wins."""
        plan = self.plan
        valid = plan.valid_runs.join(runs.select("request_id"), "request_id", "left_semi").select("request_id", "requested_at")
        if route:
            touched = plan.files.where((F.col("route") == route) & F.col("type").isNotNull()).select("request_id", "type", "route").distinct()
        else:
            touched = plan.touched_types.select("request_id", "type", F.when(F.col("from_csv"), "csv").otherwise("workbook").alias("route"))
        loads = touched.join(valid, "request_id").withColumn("unit", F.concat(F.lit(PRICE_UNIT_PREFIX), F.col("type")))
        return winners(loads.select("unit", "request_id", "requested_at", "type", "route"), "unit")

    def _loaded_rows(self, loads: DataFrame) -> DataFrame:
        """The price rows of these loads (request_id, type, route)."""
        keys = loads.select("request_id", F.col("type").alias("Type"), "route")
        return self.plan.clean_price_rows.join(keys, ["request_id", "Type", "route"], "left_semi").select(*STORED_PRICE_COLUMNS)

    def _last_lookup(self, runs: DataFrame) -> DataFrame:
        """The last valid one of ``runs`` with a lookup file, at most one row."""
        loads = self.plan.lookup_runs.join(runs.select("request_id"), "request_id", "left_semi").withColumn("unit", F.lit(LOOKUP_UNIT))
        return winners(loads.select("unit", "request_id", "requested_at"), "unit")

    def _loaded_lookups(self, run: DataFrame) -> dict[str, DataFrame]:
        """The lookup tables that one run loads."""
        batches = self.plan.lookup_batches.join(run.select("request_id"), "request_id", "left_semi")
        tables = {}
        for target, cols in LOOKUP_COLUMNS.items():
            rows = batches.where(F.col("target") == target).select(F.explode("rows").alias("cells"))
            tables[target] = rows.select(*[F.col("cells")[i].alias(c) for i, c in enumerate(cols)])
        return tables

    def _price_changes(self, runs: DataFrame, route: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
        """The new writers of Types among ``runs``, and the price rows that these put in the table."""
        best = self._last_loads(runs, route)
        # Written out: with its size known, price rows are filtered where they are read.
        newer = write_table(_newer_than_recorded(best, self.store.scan(WRITERS), or_same=route == "csv"), "new-writers")
        writers = newer.select("unit", "request_id", "requested_at")
        if not newer.take(1):
            return writers, {}
        rows = self._loaded_rows(newer)
        # A valid run has rows for every Type that it loads.
        return writers, {PRICES: self._changed(rows) if self.keep_unchanged else rows}

    def _lookup_changes(self, runs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        """The new writer of the lookup tables among ``runs``, at most one, and its tables."""
        newer = _newer_than_recorded(self._last_lookup(runs), self.store.scan(WRITERS)).persist()
        return newer, self._loaded_lookups(newer) if newer.take(1) else {}

    def _commit(self, writers: DataFrame, replaced: dict[str, DataFrame], added: dict[str, DataFrame] | None = None) -> None:
        if replaced:
            recorded = self.store.scan(WRITERS)
            replaced[WRITERS] = winners(recorded.unionByName(writers.select(*recorded.columns)), "unit")
        self.store.commit(replaced, added)

    def _changed(self, rows: DataFrame) -> DataFrame:
        """The new rows of those Types whose stored rows differ from them."""
        new, old = (t.groupBy("Type").agg(row_fingerprint().alias(name)) for t, name in ((rows, "new"), (self.store.scan(PRICES), "old")))
        return rows.join(new.join(old, "Type", "left").where(~F.col("new").eqNullSafe(F.col("old"))), "Type", "left_semi")


def _newer_than_recorded(best: DataFrame, writers: DataFrame, or_same: bool = False) -> DataFrame:
    """Keep winners whose (requested_at, request_id) is after the unit's recorded writer, or equals it if ``or_same``."""
    rec = writers.select("unit", F.struct("requested_at", "request_id").alias("rec"))
    j = best.join(rec, "unit", "left")
    order = F.struct("requested_at", "request_id")
    return j.where(F.col("rec").isNull() | (order >= F.col("rec") if or_same else order > F.col("rec"))).drop("rec")

