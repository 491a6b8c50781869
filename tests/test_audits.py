"""Audit jobs against plain Python over the same clean rows."""

from collections import Counter, defaultdict

import pytest

from gridmill import audits, jobs
from gridmill.config import STORED_PRICE_COLUMNS
from gridmill.plans.runs import RunPlan
from gridmill.sources.landed import LandedInputs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def clean(spark, folder):
    """Clean price rows of all valid runs, with their run in ``run``."""
    runs = {r["request_id"]: r for r in brute.table(folder, "run_requests")}
    return [r.asDict() | {"run": runs[r.request_id]} for r in jobs.clean_price_rows(spark, folder).collect()]


def _loads(clean):
    """(request_id, Type) -> the rows that the run stores, in the order in which runs apply."""
    by_route = defaultdict(lambda: defaultdict(list))
    for r in clean:
        key = r["run"]["requested_at"], r["request_id"], r["Type"]
        by_route[key][r["route"]].append(tuple(r[c] for c in STORED_PRICE_COLUMNS))
    return {k[1:]: v.get("csv") or v["workbook"] for k, v in sorted(by_route.items())}


def test_changes_rebuild_every_state(spark, folder, clean):
    table, changes, unchanged = defaultdict(Counter), Counter(), {}
    for r in brute.table(folder, "price_store"):
        table[r["Type"]][tuple(r[c] for c in STORED_PRICE_COLUMNS)] += 1
    for (run, kind), rows in _loads(clean).items():
        new = Counter(rows)
        for row in new | table[kind]:
            if new[row] != table[kind][row]:
                changes[run, row] = new[row] - table[kind][row]
        unchanged[run, kind] = len(rows), new == table[kind]
        table[kind] = new
    got = audits.price_changes_per_run(spark, folder).collect()
    assert {(r.request_id, tuple(r[c] for c in STORED_PRICE_COLUMNS)): r.change for r in got} == changes and len(got) == len(changes)
    assert {(r.request_id, r.Type): (r.n_rows, r.unchanged) for r in audits.unchanged_loads(spark, folder).collect()} == unchanged


def test_near_codes_equal_comparing_all(spark):
    codes = ["a", "b", "ab", "ba", "abc", "acb", "abcd", "aab", "aé", "é", "A", "a ", "bcd", "\U0001f600a", "xyz"]
    edits = lambda a: {a[:i] + c + a[j:] for i in range(len(a) + 1) for j in (i, i + 1) for c in ["", *set("".join(codes))] if j <= len(a)} - {a}
    one = lambda rows: spark.createDataFrame([(r,) for r in rows], "c string")
    got = {(r.code, r.other) for r in audits.near_codes(one(codes), one(codes)).collect()}
    assert got == {(a, b) for a in codes for b in codes if b in edits(a)}


def test_unpriced_codes(spark, folder, clean):
    traders = defaultdict(set)
    mapped = [(r["Sycode"], r["Trader"]) for r in brute.table(folder, "trader_store")]
    mapped += [tuple(r.cells) for r in jobs.load_lookup_workbook(spark, folder).collect() if r.target == "traders"]
    for code, trader in mapped:
        traders[code].add(trader)
    priced = {r["GenevaSycode"] for r in [*clean, *brute.table(folder, "price_store")]} - {""}
    rows = audits.unpriced_trader_codes(spark, folder).collect()
    assert {r.Sycode for r in rows} == set(traders) - priced - {""}
    assert all(r.traders == sorted(traders[r.Sycode] - {""}) for r in rows)
    alike = lambda a, b: a != b and any(a[:i] + a[i + 1 :] in (b, b[:i] + b[i + 1 :]) for i in range(len(a))) or any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    some = sorted({r.Sycode for r in rows})[:40]
    assert {(r.Sycode, r.priced_code) for r in rows if r.priced_code and r.Sycode in some} == {(a, b) for a in some for b in priced if alike(a, b)}


def test_trader_sheet_fit(spark, folder):
    valid = {run for run, reasons in brute.validation(folder).items() if not reasons}
    column = lambda table, c: {r[c] for r in brute.table(folder, table)} - {""}
    stored = {"traders": [column("trader_store", c) for c in ("Sycode", "Trader")], "exclusions": [column("exclusion_store", c) for c in ("GenevaSycode", "Reason")]}
    item = {r.request_id: r.item_id for r in jobs.first_lookup_file(spark, folder).collect()}
    fed = {(r.request_id, r.sheet_name) for r in jobs.dispatch_sheets(spark, folder).collect() if r.target == "traders"}
    listed = {(r.request_id, r.item_id, r.sheet_name) for r in jobs.list_sheets(spark, folder).collect()}
    want = {}
    for (run, of, sheet), grid in brute.sheets(folder, "values").items():
        if run not in valid or item.get(run) != of or (run, of, sheet) not in listed or sheet in ("PricingDays", "SycodeToExclude"):
            continue
        values = [{r[i] for r in grid[1:] if len(r) > i} - {""} for i in (0, 1)]
        fits = {t: sum(len(v & s) / len(v) if v else 0 for v, s in zip(values, known)) / 2 for t, known in stored.items()}
        best = None if not any(fits.values()) else "traders" if fits["traders"] >= fits["exclusions"] else "exclusions"
        want[run, sheet] = ((run, sheet) in fed, pytest.approx(fits["traders"]), pytest.approx(fits["exclusions"]), best)
    assert {(r.request_id, r.sheet_name): (r.loaded, r.traders_fit, r.exclusions_fit, r.best_fit) for r in audits.trader_sheet_fit(spark, folder).collect()} == want


def test_securities_per_period(spark, folder, clean):
    month = lambda t: (t.year, t.month)
    months = [month(r["requested_at"]) for r in brute.table(folder, "run_requests")]
    every = [(y, m) for y in range(2000, 2100) for m in range(1, 13) if min(months) <= (y, m) <= max(months)]
    rows = {(month(r.first_month), month(r.last_month)): r.n_securities for r in audits.securities_per_period(spark, folder).collect()}
    assert set(rows) == {(a, b) for a in every for b in every if a <= b}
    for (a, b), n in rows.items():
        exact = len({r["GenevaSycode"] for r in clean if a <= month(r["run"]["requested_at"]) <= b})
        assert abs(n - exact) <= 0.05 * exact


def test_month_end_coverage(spark, folder, clean):
    days = {r.cells[0] for r in jobs.rebuild_lookup_state(spark, folder).collect() if r.target == "pricing_days"} - {""}
    runs = defaultdict(set)
    for r in clean:
        runs[r["DateAsOf"], r["run"]["desk"], r["Type"]].add((r["run"]["requested_at"], r["request_id"]))
    want = {(d, desk, t): (len(runs[d, desk, t]), max(runs[d, desk, t], default=(None, None))[1])
            for d in days for desk in {r["desk"] for r in brute.table(folder, "run_requests")} for t in audits.EXPECTED_TYPES}
    assert {(r.MEDate, r.desk, r.Type): (r.n_runs, r.last_request_id) for r in audits.month_end_coverage(spark, folder).collect()} == want


def test_standing_marks(spark, folder, clean):
    loads, series = _loads(clean), defaultdict(lambda: defaultdict(set))
    runs = {r["request_id"]: r["run"] for r in clean}
    for (run, kind), rows in loads.items():
        for row in rows:
            series[runs[run]["desk"], row[0], kind][runs[run]["requested_at"], run].add(row[6])
    want = {}
    for key, marks in series.items():
        order = sorted(marks, reverse=True)
        n = next((i for i, k in enumerate(order) if marks[k] != marks[order[0]]), len(order))
        want[key] = sorted(marks[order[0]]), n, order[n - 1][0].replace(tzinfo=None)
    got = audits.standing_marks(spark, folder).collect()
    assert {(r.desk, r.GenevaSycode, r.Type): (r.marks, r.n_runs, r.since) for r in got} == want


def test_security_groups(spark, folder, clean):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    rows = [tuple((c, r[c]) for c in ("GenevaSycode", "CUSIP", "ISIN") if r[c] != "") for r in [*clean, *brute.table(folder, "price_store")]]
    for names in filter(None, rows):
        for name in names:
            parent[top(name)] = top(names[0])
    sizes, members = Counter(top(names[0]) for names in rows if names), defaultdict(lambda: defaultdict(list))
    for c, value in sorted(parent):
        members[top((c, value))][c].append(value)
    want = sorted((*[members[g][c] for c in ("GenevaSycode", "CUSIP", "ISIN")], n) for g, n in sizes.items())
    assert sorted((r.codes, r.cusips, r.isins, r.n_rows) for r in audits.security_groups(spark, folder).collect()) == want
