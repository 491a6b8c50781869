import json
from collections import Counter, defaultdict

from gridmill import jobs
from gridmill.config import PRICE_COLUMNS
from tests import brute


def _clean(spark, data_dir):
    return jobs.clean_price_rows(spark, data_dir).collect()


def test_quarantine_and_outcomes(spark, sf_mid):
    reasons = brute.validation(sf_mid)
    runs = brute.table(sf_mid, "run_requests")
    q = {r.request_id: (list(r.reasons), r.n_files) for r in jobs.quarantine_failed_runs(spark, sf_mid).collect()}
    want = {}
    for run in runs:
        if reasons[run["request_id"]]:
            try:
                doc = json.loads(run["input1"])
            except ValueError:
                doc = None
            names = {e.split("->")[0] if len(e.split("->")) == 2 else e for e in doc} if isinstance(doc, list) and all(isinstance(e, str) for e in doc) else set()
            want[run["request_id"]] = (reasons[run["request_id"]], len(names))
    assert q == want
    groups = defaultdict(list)
    for run in runs:
        groups[(run["desk"], run["business_date"])].append(run)
    out = {(r.desk, r.business_date): (r.n_attempts, r.last_request_id, r.last_valid) for r in jobs.run_outcomes_per_desk_day(spark, sf_mid).collect()}
    for key, rs in groups.items():
        last = max(rs, key=lambda r: (r["requested_at"], r["request_id"]))["request_id"]
        assert out[key] == (len(rs), last, not reasons[last])


def test_route_reports(spark, sf_mid):
    rows = _clean(spark, sf_mid)
    counts = defaultdict(Counter)
    sets = defaultdict(lambda: defaultdict(set))
    for r in rows:
        counts[(r.request_id, r.Type)][r.route] += 1
        sets[(r.request_id, r.Type)][r.route].add(tuple(r[c] for c in PRICE_COLUMNS))
    over = {(r.request_id, r.type): (r.n_workbook_rows, r.n_csv_rows) for r in jobs.csv_overrides_workbook(spark, sf_mid).collect()}
    assert over == {k: (c["workbook"], c["csv"]) for k, c in counts.items() if c["workbook"] and c["csv"]}
    agree = {(r.request_id, r.type): (r.n_only_workbook, r.n_only_csv) for r in jobs.csv_workbook_agreement(spark, sf_mid).collect()}
    assert agree == {
        k: (len(s["workbook"] - s["csv"]), len(s["csv"] - s["workbook"])) for k, s in sets.items() if s["workbook"] and s["csv"]
    }
    per_code = Counter((r.request_id, r.file_name, r.GenevaSycode) for r in rows)
    rep = {(r.request_id, r.file_name, r.GenevaSycode): r.n_rows for r in jobs.repeated_security_in_file(spark, sf_mid).collect()}
    assert rep == {k: n for k, n in per_code.items() if n > 1}
    approx = {r.Type: r.n_securities for r in jobs.approx_distinct_securities_per_type(spark, sf_mid).collect()}
    exact = defaultdict(set)
    for r in rows:
        exact[r.Type].add(r.GenevaSycode)
    assert set(approx) == set(exact)
    assert all(abs(approx[t] - len(v)) <= 0.05 * len(v) for t, v in exact.items())


def test_stored_table_reports(spark, sf_small):
    prices = jobs.ingest_runs(spark, sf_small).collect()
    cover = {r.GenevaSycode: (r.n_types, r.n_rows) for r in jobs.security_type_coverage(spark, sf_small).collect()}
    types, n = defaultdict(set), Counter()
    for r in prices:
        types[r.GenevaSycode].add(r.Type)
        n[r.GenevaSycode] += 1
    assert cover == {k: (len(types[k]), n[k]) for k in n}
    prov = {r.Type: (r.DateAsOf, r.request_id) for r in jobs.partition_provenance(spark, sf_small).collect()}
    dates = defaultdict(set)
    for r in prices:
        dates[r.Type].add(r.DateAsOf)
    assert {t: {d} for t, (d, _) in prov.items()} == dict(dates)
    store_types = {r["Type"] for r in brute.table(sf_small, "price_store")}
    for t, (_, rid) in prov.items():
        assert rid is not None or t in store_types


def test_excluded_securities_in_prices(spark, sf_small):
    prices = jobs.ingest_runs(spark, sf_small).collect()
    state = jobs.rebuild_lookup_state(spark, sf_small).collect()
    reasons = defaultdict(set)
    for r in state:
        if r.target == "exclusions":
            reasons[r.cells[0]].add(r.cells[1])
    counts = Counter((r.GenevaSycode, r.Type, r.DateAsOf) for r in prices if r.GenevaSycode in reasons)
    want = Counter()
    for (code, t, d), n in counts.items():
        for reason in reasons[code]:
            want[(code, t, d, reason)] = n
    got = Counter({(r.GenevaSycode, r.Type, r.DateAsOf, r.Reason): r.n_rows for r in jobs.excluded_securities_in_prices(spark, sf_small).collect()})
    assert got == want
