"""Reports over manifests and landed responses against plain Python over the same tables."""

import json
from collections import Counter

import pytest

from gridmill import jobs
from tests import brute

URL = "@microsoft.graph.downloadUrl"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def files(folder):
    runs = brute.table(folder, "run_requests")
    return [(r["request_id"], name, f) for r in runs for name, f in (brute.manifest_files(r["input1"]) or {}).items()]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _bodies(folder, name, *keys):
    """Each landed response once, with its parsed body (None if it is not JSON)."""
    out = {}
    for r in brute.table(folder, name):
        try:
            out[tuple(r[k] for k in keys)] = json.loads(r["body"])
        except ValueError:
            out[tuple(r[k] for k in keys)] = None
    return out


@pytest.mark.parametrize("route", ["workbook", "csv", "lookup"])
def test_files_for_route(spark, folder, files, route):
    want = Counter((run, name, f["item_id"], f["pos"]) for run, name, f in files if f["route"] == route)
    assert _rows(jobs.files_for_route(spark, folder, route)) == want


def test_run_file_summary(spark, folder, files):
    counts = {}
    for run, _, f in files:
        counts.setdefault(run, Counter())[f["route"]] += 1
    want = Counter((run, c["lookup"], c["workbook"], c["csv"]) for run, c in counts.items())
    assert _rows(jobs.run_file_summary(spark, folder)) == want


def test_type_name_errors(spark, folder, files):
    marks = {"workbook": ("- ", ".xlsx"), "csv": ("Price", ".csv")}
    want = Counter()
    for run, name, f in files:
        if f["route"] in marks:
            mark, ending = marks[f["route"]]
            raw = name.split(mark)[1].split(ending)[0] if mark in name else ""
            want[run, name, f["route"]] += raw == ""
    assert _rows(jobs.type_name_errors(spark, folder)) == +want


def test_list_sheets(spark, folder):
    want = Counter()
    for key, body in _bodies(folder, "sheet_listings", "request_id", "item_id").items():
        if isinstance(body, dict) and "error" not in body and isinstance(body.get("value"), list):
            want.update((*key, i, sheet["name"]) for i, sheet in enumerate(body["value"]))
    assert _rows(jobs.list_sheets(spark, folder)) == want


def test_resolve_downloads(spark, folder):
    bodies = _bodies(folder, "item_metadata", "request_id", "item_id")
    want = Counter((*key, body[URL]) for key, body in bodies.items() if isinstance(body, dict) and body.get(URL) is not None)
    assert _rows(jobs.resolve_downloads(spark, folder)) == want


def test_error_responses(spark, folder):
    want = Counter()
    for name, source in (("item_metadata", "metadata"), ("sheet_listings", "listing"), ("sheet_ranges", "range")):
        sheet = ["sheet_name"] if source == "range" else []
        for key, body in _bodies(folder, name, "request_id", "item_id", *sheet).items():
            if isinstance(body, dict) and isinstance(body.get("error"), dict):
                want[source, *key[:2], key[2] if sheet else None, body["error"].get("code")] += 1
    assert _rows(jobs.error_responses(spark, folder)) == want


@pytest.mark.parametrize("lag", [3600, 0])
def test_late_landings(spark, folder, lag):
    asked, want = {r["request_id"]: r["requested_at"] for r in brute.table(folder, "run_requests")}, {}
    for name, source in (("item_metadata", "metadata"), ("sheet_listings", "listing"), ("sheet_ranges", "range"), ("csv_files", "csv")):
        for r in brute.table(folder, name):
            late = r["fetched_at"] - asked[r["request_id"]] if r["request_id"] in asked else None
            if late is not None and late.total_seconds() > lag:
                want[source, r["request_id"], r["item_id"], r.get("sheet_name")] = late.days * 86400 + late.seconds
    assert _rows(jobs.late_landings(spark, folder, lag)) == Counter((*k, n) for k, n in want.items())
