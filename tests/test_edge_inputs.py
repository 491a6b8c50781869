import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridmill import jobs
from gridmill.plans.runs import RunPlan
from gridmill.sources.landed import LandedInputs
from tests import brute

UTC = dt.timezone.utc


def _write(root, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(root, f"{name}.parquet"))


def _edge_dir():
    """Made-up landed responses that exercise each failure path once."""
    root = tempfile.mkdtemp(prefix="edge-")
    t0 = dt.datetime(2025, 1, 2, 12, tzinfo=UTC)
    ts = pa.timestamp("us", tz="UTC")
    header = ["Geneva Sycode", "CUSIP", "ISIN", "IDC", "PD", "Avg Broker PX", "AGMark", "Action", "Reason"]

    def csv_doc(lines):
        return ("pre\r\n\r\npre,,\r\n" + ",".join(header) + "\r\n" + "".join(l + "\r\n" for l in lines)).encode()

    def rng(values, cols=9):
        return json.dumps({"columnCount": cols, "values": values, "text": values})

    runs, meta, listings, ranges, docs = [], [], [], [], []

    def run(rid, files, as_of="1/31/2025"):
        runs.append({"request_id": rid, "desk": "d", "business_date": dt.date(2025, 1, 2), "requested_at": t0 + dt.timedelta(minutes=rid),
                     "attempt": 1, "input1": json.dumps([f"{n}->{i}" for n, i in files]), "as_of": as_of})

    def url(i):
        return f"https://files.example.test/download/{i}"

    run(1, [("PriceA.csv", "m1")])
    meta.append((1, "m1", json.dumps({"id": "m1"})))  # no download address
    run(2, [("PriceB.csv", "m2")])
    meta.append((2, "m2", json.dumps({"error": {"code": "itemNotFound"}})))
    run(3, [("PriceC.csv", "m3")])
    meta.append((3, "m3", json.dumps({"@microsoft.graph.downloadUrl": url("m3")})))
    docs.append((3, "m3", url("other"), csv_doc(["X,1,,1,1,,1,Keep,"])))  # address mismatch
    run(4, [("RMBS - Q.xlsx", "w1")])
    ranges.append((4, "w1", "Pricing", '{"values": [["a", 1'))  # cut-off body
    run(5, [("lookup_cal.xlsx", "L1"), ("PriceD.csv", "m5")], as_of=None)
    listings.append((5, "L1", json.dumps({"error": {"code": "accessDenied"}})))
    meta.append((5, "m5", json.dumps({"@microsoft.graph.downloadUrl": url("m5")})))
    docs.append((5, "m5", url("m5"), csv_doc(["X,1,,1,1,,1,Keep,"])))
    run(6, [("PriceE.csv", "m6")])
    meta.append((6, "m6", json.dumps({"@microsoft.graph.downloadUrl": url("m6")})))
    docs.append((6, "m6", url("m6"), csv_doc(["X,1,,1,1,,1,Keep,,tenth"])))  # filled tenth cell
    run(7, [("PriceF.csv", "m7")])
    meta.append((7, "m7", json.dumps({"@microsoft.graph.downloadUrl": url("m7")})))
    docs.append((7, "m7", url("m7"), csv_doc([",,,,,,,,", ""])))  # header and blank records only
    run(8, [("RMBS - G.xlsx", "w2")])
    ranges.append((8, "w2", "Pricing", rng([header[:8], ["a", "b", "c", "d", "e", "f", "g", "h"]], cols=8)))
    run(9, [("RMBS - H.xlsx", "w3"), ("PriceH.csv", "m9"), ("lookup_cal.xlsx", "L2")], as_of=None)
    listings.append((9, "L2", json.dumps({"value": [{"name": "SycodeToExclude"}, {"name": "PricingDays"}, {"name": "Extra"}]})))
    ranges.append((9, "L2", "PricingDays", json.dumps({"columnCount": 3, "values": [["ME Date", "Day 1", "Day 2"]],
                                                      "text": [["ME Date", "Day 1", "Day 2"], ["", "", ""], ["", "2/3/2025", ""], ["1/31/2025", "", ""]]})))
    ranges.append((9, "L2", "SycodeToExclude", rng([["Geneva Sycode", "Reason"], ["X", " "]], cols=2)))
    ranges.append((9, "L2", "Extra", rng([["Sycode", "Trader"], ["X", "T1"], ["X", "T2"]], cols=2)))
    ranges.append((9, "w3", "Pricing", '{"columnCount":9,"values":[["h"],["X","1",null,98.8480,100,true,"","Keep","  "],["X","1",null,98.8480,100,true,"","Keep","  "]]}'))
    meta.append((9, "m9", json.dumps({"@microsoft.graph.downloadUrl": url("m9")})))
    docs.append((9, "m9", url("m9"), b"pre\n\npre\n" + ",".join(header).encode() + b'\nX,1,,"9,5",1,,1,Keep,"a ""q""\nb"\nX,2\n'))

    fetched = t0 + dt.timedelta(hours=2)
    key = [("request_id", pa.int64()), ("item_id", pa.string())]
    _write(root, "run_requests", runs, pa.schema([("request_id", pa.int64()), ("desk", pa.string()), ("business_date", pa.date32()),
                                                   ("requested_at", ts), ("attempt", pa.int32()), ("input1", pa.string()), ("as_of", pa.string())]))
    _write(root, "item_metadata", [{"request_id": r, "item_id": i, "fetched_at": fetched, "body": b} for r, i, b in meta],
           pa.schema(key + [("fetched_at", ts), ("body", pa.string())]))
    _write(root, "sheet_listings", [{"request_id": r, "item_id": i, "fetched_at": fetched, "body": b} for r, i, b in listings],
           pa.schema(key + [("fetched_at", ts), ("body", pa.string())]))
    _write(root, "sheet_ranges", [{"request_id": r, "item_id": i, "sheet_name": s, "fetched_at": fetched, "body": b} for r, i, s, b in ranges],
           pa.schema(key + [("sheet_name", pa.string()), ("fetched_at", ts), ("body", pa.string())]))
    _write(root, "csv_files", [{"request_id": r, "item_id": i, "download_url": u, "fetched_at": fetched, "content": c} for r, i, u, c in docs],
           pa.schema(key + [("download_url", pa.string()), ("fetched_at", ts), ("content", pa.binary())]))
    cols = ["GenevaSycode", "CUSIP", "ISIN", "IDC", "PD", "AvgBrokerPX", "AGMark", "Action", "Reason", "Type", "DateAsOf"]
    _write(root, "price_store", [dict(zip(cols, ["S", "", "", "", "", "", "", "", "", "Q", "12/31/2024"]))], pa.schema([(c, pa.string()) for c in cols]))
    _write(root, "trader_store", [{"Sycode": "S", "Trader": "T"}], pa.schema([("Sycode", pa.string()), ("Trader", pa.string())]))
    _write(root, "exclusion_store", [{"GenevaSycode": "S", "Reason": "r"}], pa.schema([("GenevaSycode", pa.string()), ("Reason", pa.string())]))
    return root


def test_edge_inputs_validate_and_load_like_plain_python(spark):
    root = _edge_dir()
    got = {r.request_id: list(r.reasons) for r in jobs.validate_run_inputs(spark, root).collect()}
    want = brute.validation(root)
    assert got == want
    assert want[1] == ["missing_response"] and want[2] == ["error_response"] and want[3] == ["missing_response"]
    assert want[4] == ["error_response"] and want[5] == ["error_response", "no_as_of"]
    assert want[6] == ["bad_width"] and want[7] == ["no_data"] and want[8] == ["bad_width"] and want[9] == []
    kept = RunPlan(LandedInputs(spark, root)).price_files.where(F.col("grid").isNotNull())
    got_rows = {(r.request_id, r.file_name): [list(x) for x in r.kept] for r in kept.select("request_id", "file_name", "kept").collect()}
    assert got_rows == brute.price_file_rows(root)
    assert got_rows[(9, "RMBS - H.xlsx")] == [["X", "1", "", "98.8480", "100", "true", "", "Keep", "  "]]
    assert got_rows[(9, "PriceH.csv")] == [["X", "1", "", "9,5", "1", "", "1", "Keep", 'a "q"\nb'], ["X", "2", "", "", "", "", "", "", ""]]
    as_of = {r.request_id: (r.as_of, r.source) for r in jobs.as_of_per_run(spark, root).collect()}
    assert as_of[9] == ("", "lookup") and as_of[5] == (None, "lookup") and as_of[1] == ("1/31/2025", "parameter")
    dispatch = {r.target: r.sheet_name for r in jobs.dispatch_sheets(spark, root).collect()}
    assert dispatch == {"pricing_days": "PricingDays", "exclusions": "SycodeToExclude", "traders": "Extra"}
    conflicts = [(r.source, r.Sycode, list(r.traders)) for r in jobs.trader_mapping_conflicts(spark, root).collect()]
    assert conflicts == [("run", "X", ["T1", "T2"])]
