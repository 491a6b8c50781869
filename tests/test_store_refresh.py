"""Continuing a store, deleting partitions, landing follow-up documents, and changed inputs."""

import hashlib
import json
import os
import shutil
import tempfile

import pytest

from gridmill import jobs
from gridmill.session import new_work_dir
from gridmill.sinks.tables import PRICES, TableStore, partition_overwrite


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_two_calls_on_one_store_equal_one(spark, sf_small):
    location = new_work_dir(spark, "continued")
    found = rows(jobs.refresh_existing_tables(spark, sf_small, location=location))
    prices = [("prices", list(r)) for r in jobs.ingest_runs(spark, sf_small).collect()]
    lookups = [tuple(r) for r in jobs.rebuild_lookup_state(spark, sf_small).collect()]
    assert found == sorted(prices + lookups)
    # Without new runs, a further call changes nothing.
    store, _ = jobs.run_ingest(spark, sf_small, location=location)
    assert sorted(list(r) for r in store.scan(PRICES).collect()) == sorted(r for _, r in prices)


def test_withdrawn_runs_leave_no_trace(spark, sf_small):
    requests = spark.read.parquet(f"{sf_small}/run_requests.parquet")
    valid = {r.request_id for r in jobs.validate_run_inputs(spark, sf_small).collect() if r.valid}
    latest = {}
    for r in sorted(requests.collect(), key=lambda r: (r.requested_at, r.request_id)):
        if r.request_id in valid:
            latest[r.desk] = r.request_id
    without = requests.where(~requests.request_id.isin(list(latest.values())))
    store, _ = jobs.run_ingest(spark, sf_small, runs=without)
    wanted = rows(jobs._stored_cells(store))
    location = new_work_dir(spark, "withdrawn")
    assert rows(jobs.withdraw_runs(spark, sf_small, location=location)) == wanted
    # Withdrawn runs are not applied again; withdrawing them again, or unknown runs, changes nothing.
    assert rows(jobs.withdraw_runs(spark, sf_small, [*latest.values(), -1], location)) == wanted
    # Without any run, everything is as it was before the first one.
    left = jobs.withdraw_runs(spark, sf_small, [r.request_id for r in requests.collect()], location)
    stored = {"prices": "price_store", "traders": "trader_store", "exclusions": "exclusion_store"}
    first = [(t, list(r)) for t, name in stored.items() for r in spark.read.parquet(f"{sf_small}/{name}.parquet").collect()]
    assert rows(left) == sorted(first)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
@pytest.mark.parametrize("reopened", [False, True])
def test_drop_partitions(spark, sf_small, mode, reopened):
    stored = spark.read.parquet(f"{sf_small}/price_store.parquet")
    blank = stored.limit(3).drop("Type").selectExpr("*", "'' as Type")
    location = new_work_dir(spark, "drop")
    store = TableStore(spark, location)
    store.create(stored.unionByName(blank), PRICES)
    if reopened:  # as in a new session, whose catalog doesn't know the table
        store = TableStore(spark, location, database=f"again_{mode}")
    assert store.exists(PRICES)
    with partition_overwrite(spark, mode):
        store.drop_partitions(spark.createDataFrame([("",), ("Day1 ",), ("pre",)], "v string"), PRICES)
    wanted = stored.where("Type != 'Day1 '").select(*store.scan(PRICES).columns)
    assert rows(store.scan(PRICES)) == rows(wanted)


def test_an_unfinished_write_is_no_table(spark, sf_small):
    location = new_work_dir(spark, "unfinished")
    spark.read.parquet(f"{sf_small}/trader_store.parquet").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{location}/traders"
    )
    assert not TableStore(spark, location).exists("traders")


def test_follow_up_documents(spark, sf_small):
    read = lambda t: [r.asDict() for r in spark.read.parquet(f"{sf_small}/{t}.parquet").collect()]
    files = jobs.route_files(spark, sf_small).collect()
    first = {(r.request_id, r.item_id) for r in jobs.first_lookup_file(spark, sf_small).select("request_id", "item_id").collect()}
    csv = {(r.request_id, r.item_id) for r in files if r.route == "csv"}
    base = "https://docs.example.test/v1.0/drive/items"
    bodies = {(r["request_id"], r["item_id"], r["sheet_name"]): r["body"].encode() for r in read("sheet_ranges")}
    contents = {(r["request_id"], r["item_id"], r["download_url"]): bytes(r["content"]) for r in read("csv_files")}
    wanted = set()

    def add(key, kind, sheet, location, document):
        size, digest = (None, None) if document is None else (len(document), hashlib.sha256(document).hexdigest())
        wanted.add((*key, kind, sheet, location, size, digest))

    for r in read("sheet_listings"):
        key = (r["request_id"], r["item_id"])
        for sheet in json.loads(r["body"]).get("value", []) if key in first else []:
            name = sheet["name"]
            add(key, "sheet", name, f"{base}/{key[1]}/workbook/worksheets/{name}/usedRange/", bodies.get((*key, name)))
    for r in read("item_metadata"):
        key, address = (r["request_id"], r["item_id"]), json.loads(r["body"]).get("@microsoft.graph.downloadUrl")
        if key in csv and address:
            add(key, "content", None, address, contents.get((*key, address)))
    found = [tuple(r) for r in jobs.fetch_follow_up_documents(spark, sf_small).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_an_overwritten_input_is_read_again(spark, sf_small):
    root = tempfile.mkdtemp(prefix="changed-")
    for table in os.listdir(sf_small):
        shutil.copy(f"{sf_small}/{table}", root)
        os.chmod(f"{root}/{table}", 0o644)
    before = jobs.route_files(spark, root).select("request_id").distinct().count()
    one = spark.read.parquet(f"{sf_small}/run_requests.parquet").toPandas().head(1)
    one["business_date"] = one["business_date"].astype("datetime64[s]").dt.date
    one.to_parquet(f"{root}/run_requests.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    spark.catalog.refreshByPath(root)
    assert before > 1 and jobs.route_files(spark, root).select("request_id").distinct().count() <= 1
