"""Runs on a stream wait for responses that land late, and count once."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from gridmill import jobs
from gridmill.session import new_work_dir
from gridmill.streaming.runs import stream_manifest_routing, stream_price_counts, stream_run_ingest

TABLES = ["item_metadata", "sheet_listings", "sheet_ranges", "csv_files", "price_store", "trader_store", "exclusion_store"]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_streams_equal_batch_jobs_with_late_responses(spark, sf_small):
    root = tempfile.mkdtemp(prefix="late-")
    tables = {t: pq.read_table(f"{sf_small}/{t}.parquet") for t in TABLES}
    late_run = tables["csv_files"]["request_id"][0].as_py()
    for name, table in tables.items():
        if name == "csv_files":
            table = table.filter(pc.not_equal(table["request_id"], late_run))
        pq.write_table(table, f"{root}/{name}.parquet")
    # The run requests are a table in a folder, with several files for several micro-batches.
    requests = pq.read_table(f"{sf_small}/run_requests.parquet").sort_by("requested_at")
    os.makedirs(f"{root}/run_requests.parquet")
    step = -(-len(requests) // 4)
    for i in range(0, len(requests), step):
        pq.write_table(requests.slice(i, step), f"{root}/run_requests.parquet/part-{i:05}.parquet")

    assert rows(stream_manifest_routing(spark, root)) == rows(jobs.route_files(spark, sf_small))
    ingest, counts = new_work_dir(spark, "late-ingest"), new_work_dir(spark, "late-counts")
    stream_run_ingest(spark, root, ingest)
    partial = {r.Type: r.n_runs for r in stream_price_counts(spark, root, counts).collect()}

    # The responses land long after the last request; a restart brings no new request.
    pq.write_table(tables["csv_files"], f"{root}/csv_files.parquet")
    clean = jobs.clean_price_rows(spark, sf_small).select("request_id", "Type").collect()
    wanted = sorted((t, sum(r.Type == t for r in clean), len({r.request_id for r in clean if r.Type == t})) for t in {r.Type for r in clean})
    for _ in range(2):
        assert rows(stream_run_ingest(spark, root, ingest)) == rows(jobs.ingest_runs(spark, sf_small))
        assert rows(stream_price_counts(spark, root, counts)) == wanted
    assert sum(partial.values()) <= sum(n for _, _, n in wanted)
