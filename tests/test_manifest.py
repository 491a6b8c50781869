from pyspark.sql import functions as F

from gridmill.operators import manifest as mf

RUN_SCHEMA = "request_id bigint, input1 string"


def _runs(spark, rows):
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_latest_id_first_position_and_routes(spark):
    m = (
        '["lookup_a.xlsx->i1", "RMBS - pre.xlsx->i2", "lookup_b.xlsx->i3", '
        '"PricePre.csv->i4", "lookup_a.xlsx->i5", "RMBS - day1.xlsx->i6"]'
    )
    files = mf.manifest_files(mf.with_manifest(_runs(spark, [(1, m)])))
    got = {(r.file_name, r.item_id, r.pos, r.route, r.type) for r in files.collect()}
    assert got == {
        ("lookup_a.xlsx", "i5", 0, "lookup", None),
        ("RMBS - pre.xlsx", "i2", 1, "workbook", "Pre"),
        ("lookup_b.xlsx", "i3", 2, "lookup", None),
        ("PricePre.csv", "i4", 3, "csv", "Pre"),
        ("RMBS - day1.xlsx", "i6", 5, "workbook", "Day1"),
    }
    first = mf.first_lookup(files).collect()
    assert [(r.file_name, r.item_id) for r in first] == [("lookup_a.xlsx", "i5")]


def test_bad_manifests_give_no_entries(spark):
    rows = [
        (1, '["a->1", 2]'),  # non-string element
        (2, "[]"),
        (3, '["RMBS - PRE.xlsx->x"'),  # cut-off JSON
        (4, '{"a": "b"}'),
        (5, '["x->1", null]'),
        (6, '["caf\\u00e9.csv->7", " RMBS - pre.xlsx->8"]'),
    ]
    m = mf.with_manifest(_runs(spark, rows))
    entries = mf.manifest_entries(m).collect()
    assert sorted((r.request_id, r.pos, r.entry) for r in entries) == [(6, 0, "café.csv->7"), (6, 1, " RMBS - pre.xlsx->8")]
    ok = {r.request_id: r.json_ok for r in m.select("request_id", "json_ok").collect()}
    assert ok == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True}
    routes = {r.file_name: r.route for r in mf.manifest_files(m).collect()}
    # Prefixes are case-sensitive and tested on the untrimmed name.
    assert routes == {"café.csv": "csv", " RMBS - pre.xlsx": "csv"}


def test_split_flags_entries_without_exactly_one_arrow(spark):
    m = mf.with_manifest(_runs(spark, [(1, '["a.csv->1", "b.csv", "c->d->e", "->"]')]))
    rows = sorted(mf.split_entries(m).collect(), key=lambda r: r.pos)
    assert [(r.file_name, r.item_id, r.ok) for r in rows] == [
        ("a.csv", "1", True),
        ("b.csv", None, False),
        ("c->d->e", None, False),
        ("", "", True),
    ]
    assert m.select("entry_ok").first().entry_ok is False
    assert mf.manifest_files(m).count() == 0


def test_repeated_names_keep_every_id_in_order(spark):
    m = mf.with_manifest(_runs(spark, [(1, '["P1.csv->a", "x.csv->b", "P1.csv->c", "P1.csv->d"]')]))
    rows = mf.repeated_names(m, mf.manifest_files(m)).collect()
    assert [(r.file_name, r.ids, r.kept_id) for r in rows] == [("P1.csv", ["a", "c", "d"], "d")]


def test_extension_routing(spark):
    df = spark.createDataFrame([("a.xlsx",), ("lookup.xlsx",), ("b.XLSX",), ("c.csv",)], "n string")
    got = [r.r for r in df.select(mf.extension_rule(F.col("n")).alias("r")).collect()]
    assert got == ["workbook", "workbook", "csv", "csv"]
