from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests import brute
from gridmill import jobs
from gridmill.config import STORED_PRICE_COLUMNS
from gridmill.plans.runs import RunPlan
from gridmill.plans.state import FinalState
from gridmill.sources.landed import LandedInputs


def _kept(spark, data_dir):
    pf = RunPlan(LandedInputs(spark, data_dir)).price_files.where(F.col("grid").isNotNull())
    return {(r.request_id, r.file_name): [list(x) for x in r.kept] for r in pf.select("request_id", "file_name", "kept").collect()}


def test_kept_rows_match_plain_python(spark, sf_mid):
    assert _kept(spark, sf_mid) == brute.price_file_rows(sf_mid)


def test_kept_rows_match_plain_python_on_odd_rows(spark, odd_dir):
    assert _kept(spark, odd_dir) == brute.price_file_rows(odd_dir)


def _as_rows(df):
    return Counter(tuple(r[c] for c in STORED_PRICE_COLUMNS) for r in df.collect())


def _replayed(spark, data_dir):
    plan = RunPlan(LandedInputs(spark, data_dir))
    valid = plan.valid_runs.select("request_id", "requested_at").collect()
    touched = defaultdict(dict)
    for r in plan.touched_types.collect():
        touched[r.request_id][r.type] = r.from_csv
    rows = defaultdict(list)
    for r in plan.clean_price_rows.collect():
        if touched[r.request_id].get(r.Type) == (r.route == "csv"):
            rows[(r.request_id, r.Type)].append({c: r[c] for c in STORED_PRICE_COLUMNS})
    order = sorted(valid, key=lambda r: (r.requested_at, r.request_id))
    steps = [(r.request_id, sorted(touched[r.request_id])) for r in order]
    store = brute.table(data_dir, "price_store")
    return Counter(tuple(r[c] for c in STORED_PRICE_COLUMNS) for r in brute.replay(store, steps, rows))


def test_ingest_equals_run_by_run_replay(spark, sf_small):
    want = _replayed(spark, sf_small)
    assert _as_rows(jobs.ingest_runs(spark, sf_small)) == want
    assert _as_rows(FinalState(RunPlan(LandedInputs(spark, sf_small))).prices) == want


def test_restart_and_stream_reach_the_same_table(spark, sf_small):
    want = _as_rows(jobs.ingest_runs(spark, sf_small))
    assert _as_rows(jobs.rerun_after_stop(spark, sf_small)) == want
    from gridmill.streaming.runs import stream_run_ingest

    assert _as_rows(stream_run_ingest(spark, sf_small)) == want


def test_odd_rows_ingest(spark, odd_dir):
    want = _replayed(spark, odd_dir)
    assert _as_rows(FinalState(RunPlan(LandedInputs(spark, odd_dir))).prices) == want


def test_sf0001_counts_per_type(spark, sf_small):
    got = {(r.Type, r.DateAsOf): r.n for r in jobs.price_rows_per_type(spark, sf_small).collect()}
    assert sum(got.values()) == jobs.ingest_runs(spark, sf_small).count()
    assert all(n > 0 for n in got.values())
