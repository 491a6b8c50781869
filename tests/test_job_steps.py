"""Every step of the loads, run as a job over whole tables and compared with plain Python."""

from collections import Counter

import pytest

from gridmill import jobs

from tests import brute

NINE = "GenevaSycode CUSIP ISIN IDC PD AvgBrokerPX AGMark Action Reason"
STORED = f"{NINE} Type DateAsOf"
CASES = []


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_root):
    return Landed(f"{data_root}/{request.param}")


class Landed:
    """What plain Python reads from one folder of landed tables."""

    def __init__(self, folder):
        self.folder = folder
        self.runs = {r["request_id"]: r for r in brute.table(folder, "run_requests")}
        self.files = {rid: brute.manifest_files(r["input1"]) or {} for rid, r in self.runs.items()}
        self.values, self.text = brute.sheets(folder, "values"), brute.sheets(folder, "text")
        self.documents, self.grids = brute.documents(folder), brute.price_grids(folder)
        self.valid = {rid for rid, reasons in brute.validation(folder).items() if not reasons}
        self.lookups = {}
        for (rid, target), rows in brute.lookup_rows(folder).items():
            first = self.lookups[rid, target] = {}
            for i, row in enumerate(rows, 1):
                cells = tuple(c or "" for c in (row + [None] * 3)[: 3 if target == "pricing_days" else 2])
                if any(cells):
                    first.setdefault(cells, i)

    def first_day(self, rid):
        return next((cells[0] for cells in self.lookups.get((rid, "pricing_days"), ())), None)

    def as_of(self, rid):
        has_lookup = any(f["route"] == "lookup" for f in self.files[rid].values())
        return self.first_day(rid) if has_lookup else self.runs[rid]["as_of"]

    def type_of(self, rid, name):
        return brute._type_of(name, self.files[rid][name]["route"])

    def positional(self):
        """Data rows of price files of the right width: request_id, file_name, row_idx and nine cells."""
        for (rid, name), (route, grid, width) in self.grids.items():
            start = 1 if route == "workbook" else 4
            if width != 9 if route == "workbook" else any(any(r[9:]) for r in grid[start:]):
                continue
            for i, row in enumerate(grid[start:], start):
                yield rid, name, i, *(row + [""] * 9)[:9]

    def filled(self):
        return [r for r in self.positional() if any(r[3:])]

    def clean(self, rid):
        """A run's clean price rows: route, file_name and the eleven stored columns."""
        for (run, name), (route, grid, _) in self.grids.items():
            if run == rid:
                for row in brute.clean(grid[1 if route == "workbook" else 4 :], 9):
                    yield route, name, *row, self.type_of(rid, name), self.as_of(rid)

    def earliest(self, candidates):
        return min(candidates, key=lambda rid: (self.runs[rid]["requested_at"], rid), default=None)

    def first_load(self):
        return self.earliest(rid for rid in self.valid if any(self.clean(rid)))

    def loaded(self, rid):
        """What a run leaves in the partitions it replaces: CSV rows where a CSV file has the Type."""
        rows = list(self.clean(rid))
        from_csv = {r[-2] for r in rows if r[0] == "csv"}
        return [r[2:] for r in rows if r[0] == "csv" or r[-2] not in from_csv]

    def stored(self, name, columns):
        return [tuple(r[c] for c in columns.split()) for r in brute.table(self.folder, name)]

    def batch(self, target):
        """The first valid run's rows of one lookup table that has any."""
        rid = self.earliest(rid for (rid, t), rows in self.lookups.items() if t == target and rows and rid in self.valid)
        return list(self.lookups.get((rid, target), ()))


def case(name, columns):
    def add(expected):
        CASES.append(pytest.param(getattr(jobs, name), columns.split(), expected, id=name))

    return add


def plain(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


case("read_sheet_values", "request_id item_id sheet_name row_idx cells")(
    lambda t: [(*key, i, row) for key, grid in t.values.items() for i, row in enumerate(grid)]
)
case("read_sheet_text", "request_id item_id sheet_name row_idx cells")(
    lambda t: [(*key, i, row) for key, grid in t.text.items() for i, row in enumerate(grid)]
)
case("decode_documents", "request_id item_id ok text")(
    lambda t: [(*key, text is not None, text) for key, (_, text) in t.documents.items()]
)
case("csv_grid", "request_id item_id row_idx cells")(
    lambda t: [(*key, i, r) for key, (_, text) in t.documents.items() for i, r in enumerate(brute.records(text or ""))]
)
case("skip_preamble", "request_id item_id row_idx is_header cells")(
    lambda t: [(*key, i, i == 3, r) for key, (_, text) in t.documents.items() for i, r in enumerate(brute.records(text or "")) if i > 2]
)
case("tag_source_file", "request_id file_name route row_idx cells")(
    lambda t: [(*key, route, i, row) for key, (route, grid, _) in t.grids.items() for i, row in enumerate(grid)]
)
case("read_named_sheet", "request_id file_name row_idx cells")(
    lambda t: [(*key, i, row) for key, (route, grid, _) in t.grids.items() if route == "workbook" for i, row in enumerate(grid)]
)
case("rename_positional", f"request_id file_name row_idx {NINE}")(lambda t: t.positional())
case("blanks_to_null", f"request_id file_name row_idx {NINE}")(lambda t: [(*r[:3], *(c or None for c in r[3:])) for r in t.positional()])
case("drop_blank_rows", f"request_id file_name row_idx {NINE}")(lambda t: [(*r[:3], *(c or None for c in r[3:])) for r in t.filled()])
case("nulls_to_blank", f"request_id file_name row_idx {NINE}")(lambda t: [(*r[:3], *(c or "" for c in r[3:])) for r in t.filled()])
case("distinct_per_file", f"request_id file_name {NINE}")(lambda t: {(*r[:2], *(c or "" for c in r[3:])) for r in t.filled()})
case("load_price_workbooks", f"request_id file_name {STORED}")(
    lambda t: [(rid, *r[1:]) for rid in t.valid for r in t.clean(rid) if r[0] == "workbook"]
)
case("load_price_csvs", f"request_id file_name {STORED}")(lambda t: [(rid, *r[1:]) for rid in t.valid for r in t.clean(rid) if r[0] == "csv"])
case("union_price_files", f"request_id route {STORED}")(lambda t: [(rid, r[0], *r[2:]) for rid in t.valid for r in t.clean(rid)])
case("conform_schema", STORED)(lambda t: [r[2:] for rid in t.valid for r in t.clean(rid)])
case("first_pricing_day", "request_id med")(lambda t: [(rid, t.first_day(rid)) for rid in t.runs if t.first_day(rid) is not None])
case("distinct_lookup_rows", "request_id target row_idx cells")(lambda t: [(*key, i, cells) for key, rows in t.lookups.items() for cells, i in rows.items()])
case("lookup_key_values", "request_id column value")(
    lambda t: {(rid, c, v) for (rid, target), rows in t.lookups.items() if target == "traders" for r in rows for c, v in zip(("Sycode", "Trader"), r)}
)
case("append_price_rows", STORED)(lambda t: t.stored("price_store", STORED) + [r[2:] for r in t.clean(t.first_load())])
case("create_price_table", STORED)(lambda t: t.loaded(t.first_load()))
case("truncate_lookup_table", "Sycode Trader")(lambda t: [])


@case("stamp_as_of", f"request_id file_name row_idx {STORED}")
def _(t):
    tagged = [(*r[:3], *(c or "" for c in r[3:]), t.type_of(*r[:2]), t.as_of(r[0])) for r in t.filled()]
    return [r for r in tagged if None not in r[-2:]]


@case("promote_header", "request_id item_id sheet_name row_idx record")
def _(t):
    lookups = {key: grid for key, grid in t.values.items() if key[2] != "Pricing"}
    return [(*key, i, dict(zip(grid[0], row))) for key, grid in lookups.items() for i, row in enumerate(grid) if i]


@case("strip_header_spaces", "raw name")
def _(t):
    headers = [grid[0] for grid in t.values.values() if grid]
    headers += [r for _, text in t.documents.values() for r in brute.records(text or "")[3:4]]
    return {(raw, raw.replace(" ", "")) for header in headers for raw in header}


@case("replace_type_partitions", STORED)
def _(t):
    new = t.loaded(t.first_load())
    return [r for r in t.stored("price_store", STORED) if r[-2] not in {n[-2] for n in new}] + new


@case("replace_first_exclusion", "GenevaSycode Reason")
def _(t):
    batch = t.batch("exclusions")
    return [r for r in t.stored("exclusion_store", "GenevaSycode Reason") if r not in batch[:1]] + batch


@case("replace_by_trader_lists", "Sycode Trader")
def _(t):
    batch = t.batch("traders")
    codes, traders = {r[0] for r in batch}, {r[1] for r in batch}
    return [r for r in t.stored("trader_store", "Sycode Trader") if r[0] not in codes or r[1] not in traders] + batch


def lookup_tables(t):
    rid = t.earliest(rid for rid in t.valid if any(f["route"] == "lookup" for f in t.files[rid].values()))
    return [(target, cells) for (run, target), rows in t.lookups.items() if run == rid for cells in rows]


case("create_lookup_tables", "target cells")(lookup_tables)
case("full_refresh_lookup", "target cells")(lookup_tables)


@case("invalid_utf8_files", "request_id item_id file_name n_bytes")
def _(t):
    for (rid, item), (content, text) in t.documents.items():
        if text is None:
            yield rid, item, min((n for n, f in t.files.get(rid, {}).items() if f["item_id"] == item), default=None), len(content)


@case("manifest_repeated_names", "request_id file_name ids kept_id")
def _(t):
    for rid, files in t.files.items():
        entries = [e.split("->") for e in brute.json.loads(t.runs[rid]["input1"])] if files else []
        for name in files:
            ids = [item for n, item in entries if n == name]
            if len(ids) > 1:
                yield rid, name, ids, ids[-1]


@pytest.mark.parametrize("job, columns, expected", CASES)
def test_job(spark, landed, job, columns, expected):
    found = job(spark, landed.folder)
    assert found.columns == columns
    found, wanted = Counter(map(plain, found.collect())), Counter(map(plain, expected(landed)))
    assert not found - wanted and not wanted - found
