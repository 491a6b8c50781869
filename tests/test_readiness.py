from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridmill import jobs
from gridmill.session import new_work_dir
from gridmill.streaming.readiness import follow_runs, stream_run_readiness
from tests import brute

TABLES = ("run_requests", "item_metadata", "sheet_listings", "sheet_ranges", "csv_files")


def _expected(spark, folder):
    """request_id -> documents needed and landed, and when the run was complete."""
    at = {}
    for name, kinds in (("sheet_listings", ["listing"]), ("item_metadata", ["metadata"]), ("sheet_ranges", ["sheet", "range"]), ("csv_files", ["content"])):
        for r in brute.table(folder, name):
            for kind in kinds:
                place = r["sheet_name"] if kind == "sheet" else r["download_url"] if kind == "content" else None
                if kind != "range" or r["sheet_name"] == "Pricing":
                    at[r["request_id"], r["item_id"], kind, place] = r["fetched_at"]
    needed = defaultdict(set)
    for r in jobs.request_locations(spark, folder).collect():
        needed[r.request_id].add((r.request_id, r.item_id, r.kind, None))
    for r in jobs.fetch_follow_up_documents(spark, folder).collect():
        needed[r.request_id].add((r.request_id, r.item_id, r.kind, r.sheet_name if r.kind == "sheet" else r.location))
    want = {}
    for run in brute.table(folder, "run_requests"):
        documents = needed[run["request_id"]]
        times = [at[d] for d in documents if d in at]
        ready = max([run["requested_at"], *times]).replace(tzinfo=None) if len(times) == len(documents) else None
        want[run["request_id"]] = len(documents), len(times), ready
    return want


def _status(rows):
    return {r.request_id: (r.n_needed, r.n_landed, r.ready_at) for r in rows.collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_readiness_of_all_runs(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert _status(stream_run_readiness(spark, folder)) == _expected(spark, folder)


def test_a_later_call_releases_the_rest_once(spark, sf_small):
    """Half of the responses arrive first, some before their run; a second call gets the others."""
    folder, work = new_work_dir(spark, "test-arrivals"), new_work_dir(spark, "test-readiness")

    def arrive(half):
        for name in TABLES:
            rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
            part = F.pmod(F.xxhash64(*[c for c in rows.columns if c.endswith("_id")], F.lit(name)), F.lit(2)) == half
            rows.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    arrive(0)
    early = {r.request_id for r in follow_runs(spark, folder, work).where("released").collect()}
    arrive(1)
    want = _expected(spark, sf_small)
    assert _status(stream_run_readiness(spark, folder, work)) == want
    released = [r.request_id for r in follow_runs(spark, folder, work).where("released").collect()]
    assert sorted(released) == sorted(run for run, status in want.items() if status[2]) and early < set(released)
