from gridmill.session import new_work_dir
from gridmill.sources.landed import LandedInputs


def test_copies_count_once_without_sorting_documents(spark):
    folder = new_work_dir(spark, "test-copies")
    keys = [(1, "a", "s"), (1, "a", "s"), (1, "a", "t"), (2, None, "s"), (2, None, "s"), (None, "a", "s")]
    rows = spark.createDataFrame([(*k, f"body of {k}") for k in keys], "request_id bigint, item_id string, sheet_name string, body string")
    rows.repartition(3).write.parquet(f"{folder}/sheet_ranges.parquet")
    found = LandedInputs(spark, folder).sheet_ranges
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(repr((*k, f"body of {k}")) for k in set(keys))
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
