from collections import Counter

from pyspark.sql import functions as F

from gridmill import jobs
from gridmill.config import STORED_PRICE_COLUMNS
from gridmill.session import new_work_dir
from gridmill.sinks.tables import PRICES, TableStore, stage_view
from gridmill.streaming.runs import stream_manifest_routing, stream_price_counts

SCHEMA = ", ".join(f"{c} string" for c in STORED_PRICE_COLUMNS)


def _rows(spark, spec):
    """spec: list of (GenevaSycode, Type, DateAsOf); the other cells are made up."""
    data = [(g, "C", "I", "1.0", "2", "", "3", "Keep", " ", t, d) for g, t, d in spec]
    return spark.createDataFrame(data, SCHEMA)


def _table(store):
    return Counter((r.GenevaSycode, r.Type, r.DateAsOf) for r in store.scan(PRICES).collect())


def test_partition_replacement_sequence(spark):
    store = TableStore(spark, new_work_dir(spark, "test-seq"))
    assert not store.exists(PRICES)
    first = _rows(spark, [("a", "Pre", "d1"), ("b", "Pre", "d1"), ("c", "Post", "d1"), ("d", "01", "d1"), ("e", "", "d1"), ("f", "Day1 ", "d1")])
    store.replace_partitions(first)
    before = _table(store)
    store.replace_partitions(first)
    assert _table(store) == before
    store.replace_partitions(_rows(spark, [("z", "Pre", "d2")]))
    after = _table(store)
    assert after[("z", "Pre", "d2")] == 1 and ("a", "Pre", "d1") not in after
    # Untouched partitions keep their rows and their date, '01' stays text and '' stays ''.
    for key in [("c", "Post", "d1"), ("d", "01", "d1"), ("e", "", "d1"), ("f", "Day1 ", "d1")]:
        assert after[key] == 1
    store.drop_partitions(spark.createDataFrame([("",), ("Day1 ",), ("missing",)], "Type string"))
    assert {t for _, t, _ in _table(store)} == {"Pre", "Post", "01"}


def test_full_refresh_and_truncate_keep_the_table(spark):
    store = TableStore(spark, new_work_dir(spark, "test-lookup"))
    df = spark.createDataFrame([("S1", "T1"), ("S1", "T2")], "Sycode string, Trader string")
    store.full_refresh(df, "traders")
    store.full_refresh(df.limit(1), "traders")
    assert store.scan("traders").count() == 1
    store.truncate("traders")
    assert store.exists("traders") and store.scan("traders").count() == 0
    assert {r.table: r.Total for r in store.totals().collect()} == {"traders": 0}


def test_drop_type_partitions_job(spark, sf_small):
    kept = jobs.drop_type_partitions(spark, sf_small)
    types = {r.Type for r in kept.select("Type").distinct().collect()}
    assert "Pre" not in types and "Day1 " not in types
    store_types = {r.Type for r in spark.read.parquet(f"{sf_small}/price_store.parquet").select("Type").distinct().collect()}
    assert types == store_types - {"Pre", "Day1 "}


def test_streams_agree_with_batch(spark, sf_small):
    routed = Counter(tuple(r) for r in stream_manifest_routing(spark, sf_small).collect())
    assert routed == Counter(tuple(r) for r in jobs.route_files(spark, sf_small).collect())
    counts = {r.Type: (r.n_rows, r.n_runs) for r in stream_price_counts(spark, sf_small).collect()}
    rows = jobs.clean_price_rows(spark, sf_small)
    want = rows.groupBy("Type").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("r")).collect()
    assert counts == {r.Type: (r.n, r.r) for r in want}


def test_stage_view_replaces_earlier_view(spark):
    stage_view(spark.createDataFrame([(1,)], "x int"), "staged_batch")
    stage_view(spark.createDataFrame([(2,), (3,)], "x int"), "staged_batch")
    assert sorted(r.x for r in spark.sql("SELECT x FROM staged_batch").collect()) == [2, 3]


def test_stream_restart_keeps_rows_once(spark, sf_small):
    work = new_work_dir(spark, "test-restart")
    first = Counter(tuple(r) for r in stream_manifest_routing(spark, sf_small, work).collect())
    again = Counter(tuple(r) for r in stream_manifest_routing(spark, sf_small, work).collect())
    assert first == again and sum(first.values()) > 0


def test_ingest_stream_restart_applies_nothing_twice(spark, sf_small):
    from gridmill.streaming.runs import stream_run_ingest

    work = new_work_dir(spark, "test-stream-restart")
    first = Counter(tuple(r) for r in stream_run_ingest(spark, sf_small, work).collect())
    again = Counter(tuple(r) for r in stream_run_ingest(spark, sf_small, work).collect())
    assert first == again and sum(first.values()) > 0
