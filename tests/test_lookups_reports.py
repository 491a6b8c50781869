from collections import Counter

from gridmill import jobs
from tests import brute


def _valid(data_dir):
    return {rid for rid, reasons in brute.validation(data_dir).items() if not reasons}


def _ordered_valid_lookup_runs(data_dir, batches):
    runs = {r["request_id"]: r["requested_at"] for r in brute.table(data_dir, "run_requests")}
    valid = _valid(data_dir)
    ids = {rid for rid, _ in batches if rid in valid}
    return sorted(ids, key=lambda rid: (runs[rid], rid))


def test_lookup_batches_and_state(spark, sf_mid):
    batches = brute.lookup_batches(sf_mid)
    valid = _valid(sf_mid)
    want = Counter((rid, t, tuple(c)) for (rid, t), rows in batches.items() if rid in valid for c in rows)
    got = Counter((r.request_id, r.target, tuple(r.cells)) for r in jobs.load_lookup_workbook(spark, sf_mid).collect())
    assert got == want
    order = _ordered_valid_lookup_runs(sf_mid, batches)
    last = order[-1]
    state = Counter((t, tuple(c)) for (rid, t), rows in batches.items() if rid == last for c in rows)
    assert Counter((r.target, tuple(r.cells)) for r in jobs.rebuild_lookup_state(spark, sf_mid).collect()) == state


def test_lookup_changes_between_fetches(spark, sf_mid):
    batches = brute.lookup_batches(sf_mid)
    order = _ordered_valid_lookup_runs(sf_mid, batches)
    want = {}
    for prev, cur in zip(order, order[1:]):
        a = {tuple(c) for c in batches.get((cur, "traders"), [])}
        b = {tuple(c) for c in batches.get((prev, "traders"), [])}
        want[cur] = (prev, len(a - b), len(b - a), len(a & b))
    got = {r.request_id: (r.prev_request_id, r.n_added, r.n_removed, r.n_same) for r in jobs.lookup_changes_between_fetches(spark, sf_mid).collect()}
    assert got == want


def test_trader_mapping_conflicts(spark, sf_mid):
    batches = brute.lookup_batches(sf_mid)
    valid = _valid(sf_mid)
    groups = {}
    for r in brute.table(sf_mid, "trader_store"):
        groups.setdefault(("stored", None, r["Sycode"]), set()).add(r["Trader"])
    for (rid, t), rows in batches.items():
        if t == "traders" and rid in valid:
            for code, trader in rows:
                groups.setdefault(("run", rid, code), set()).add(trader)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {(r.source, r.request_id, r.Sycode): list(r.traders) for r in jobs.trader_mapping_conflicts(spark, sf_mid).collect()}
    assert got == want


def test_cleaning_loss_and_widths(spark, sf_mid):
    valid = _valid(sf_mid)
    kept = brute.price_file_rows(sf_mid)
    got = {(r.request_id, r.file_name): r for r in jobs.cleaning_loss_per_file(spark, sf_mid).collect()}
    assert {k for k in kept if k[0] in valid} == set(got)
    for key, row in got.items():
        assert row.n_kept == len(kept[key])
        assert row.n_data == row.n_blank + row.n_repeat + row.n_kept
    widths = {(r.request_id, r.file_name): r.width for r in jobs.width_violations(spark, sf_mid).collect()}
    assert all(w != 9 for w in widths.values())
    bad_width_runs = {rid for rid, reasons in brute.validation(sf_mid).items() if "bad_width" in reasons}
    assert {rid for rid, _ in widths} <= bad_width_runs
