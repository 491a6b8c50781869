"""A step reads the response tables, so requests that have arrived together share one."""

import os

import pytest
from pyspark.sql import functions as F

from gridmill.session import folder_names, new_work_dir
from gridmill.streaming import runs


@pytest.mark.parametrize("step_bytes,steps", [(runs.STEP_BYTES, 1), (1, 4)])
def test_steps_grow_with_bytes_and_not_with_files(spark, sf_small, monkeypatch, step_bytes, steps):
    monkeypatch.setattr(runs, "STEP_BYTES", step_bytes)
    folder, work = new_work_dir(spark, "test-steps").removeprefix("file:"), new_work_dir(spark, "test-steps-work")
    os.makedirs(folder)
    for name in ("item_metadata", "sheet_listings", "sheet_ranges", "csv_files"):
        os.symlink(f"{sf_small}/{name}.parquet", f"{folder}/{name}.parquet")
    requests = spark.read.parquet(f"{sf_small}/run_requests.parquet")
    for part in range(4):
        requests.where(F.pmod("request_id", F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/run_requests.parquet")
    counts = {r.Type: (r.n_rows, r.n_runs) for r in runs.stream_price_counts(spark, folder, work).collect()}
    rows = runs.RunPlan(runs.LandedInputs(spark, sf_small)).clean_price_rows
    want = rows.groupBy("Type").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("r")).collect()
    assert counts == {r.Type: (r.n, r.r) for r in want}
    assert len([n for n in folder_names(spark, f"{work}/done") if n.startswith("step=")]) == steps
