"""Reports over all loads against plain Python on the clean rows and the stored tables."""

import collections
import datetime
import re
import statistics

import pytest

from gridmill import jobs, reports
from gridmill.config import STORED_PRICE_COLUMNS


@pytest.fixture(scope="module")
def loads(spark, sf_small):
    clean = jobs.clean_price_rows(spark, sf_small).collect()
    runs = {r.request_id: r for r in spark.read.parquet(f"{sf_small}/run_requests.parquet").collect()}
    from_csv = {(r.request_id, r.type) for r in jobs.touched_types(spark, sf_small).collect() if r.from_csv}
    return clean, runs, from_csv


def stays(row, from_csv):
    return row.route == "csv" or (row.request_id, row.Type) not in from_csv


def test_price_history(spark, sf_small, loads):
    clean, runs, from_csv = loads
    of = collections.defaultdict(set)
    for r in clean:
        of[r.GenevaSycode].add((runs[r.request_id].requested_at, r.request_id))
    number = {(code, run): i for code, found in of.items() for i, (_, run) in enumerate(sorted(found), 1)}
    wanted = collections.Counter((number[r.GenevaSycode, r.request_id], runs[r.request_id].desk, stays(r, from_csv), *r) for r in clean)
    found = reports.price_history_per_security(spark, sf_small).collect()
    assert collections.Counter((r.run_no, r.desk, r.stored, *(r[c] for c in clean[0].asDict())) for r in found) == wanted


def test_month_ends(spark, sf_small, loads):
    clean, runs, from_csv = loads
    found = collections.defaultdict(collections.Counter)
    for r in reports.price_table_at_month_ends(spark, sf_small).collect():
        found[r.month_end][tuple(r)[1:]] += 1
    table = collections.defaultdict(collections.Counter)
    for r in spark.read.parquet(f"{sf_small}/price_store.parquet").select(*STORED_PRICE_COLUMNS).collect():
        table[r.Type][tuple(r)] += 1
    by_run = collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    for r in clean:
        if stays(r, from_csv):
            by_run[r.request_id][r.Type][tuple(r[c] for c in STORED_PRICE_COLUMNS)] += 1
    pending = sorted(runs.values(), key=lambda r: (r.requested_at, r.request_id))
    month, months = pending[0].requested_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0), 0
    while pending or not months:
        following = (month + datetime.timedelta(days=32)).replace(day=1)
        while pending and pending[0].requested_at < following:
            table.update(by_run[pending.pop(0).request_id])
        months += 1
        assert found[(following - datetime.timedelta(days=1)).date()] == sum(table.values(), collections.Counter())
        month = following
    assert len(found) == months


def test_trader_sheets(spark, sf_small):
    traders = collections.defaultdict(set)
    for r in jobs.rebuild_lookup_state(spark, sf_small).where("target = 'traders'").collect():
        if all(r.cells):
            traders[r.cells[0]].add(r.cells[1])
    wanted = collections.Counter()
    for r in jobs.ingest_runs(spark, sf_small).collect():
        wanted.update((t, *r) for t in traders.get(r.GenevaSycode, {""}))
    assert collections.Counter(map(tuple, reports.price_sheets_per_trader(spark, sf_small).collect())) == wanted


def test_mark_gaps(spark, sf_small, loads):
    clean, runs, from_csv = loads
    number = lambda text: float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    gaps = collections.defaultdict(list)
    for r in clean:
        if stays(r, from_csv):
            for source in reports.MARK_SOURCES:
                a, b = number(r.AGMark), number(r[source])
                gaps[runs[r.request_id].desk, r.Type, source].append(None if a is None or b is None else abs(a - b))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.mark_gaps_per_desk(spark, sf_small).collect()}
    assert set(found) == set(gaps)
    for key, values in gaps.items():
        real = [v for v in values if v is not None]
        summary = (statistics.median(real), max(real)) if real else (None, None)
        assert found[key] == pytest.approx((len(values), len(real), *summary))
