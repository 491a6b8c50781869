"""Plain-Python statements of the ingest over the landed tables, used as independent statements of the expected results.

They read the Parquet files with pyarrow and follow the rules file by file and run by run,
with none of the library's code.
"""

import csv
import io
import json

import pyarrow.parquet as pq

NINE = 9


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def manifest_files(input1):
    try:
        doc = json.loads(input1)
    except ValueError:
        return None
    if not isinstance(doc, list) or not doc or not all(isinstance(e, str) for e in doc):
        return None
    parts = [e.split("->") for e in doc]
    if any(len(p) != 2 for p in parts):
        return None
    files = {}
    for pos, (name, item) in enumerate(parts):
        if name in files:
            files[name] = (files[name][0], item)
        else:
            files[name] = (pos, item)
    return {n: {"pos": p, "item_id": i, "route": route(n)} for n, (p, i) in files.items()}


def route(name):
    if name.startswith("lookup"):
        return "lookup"
    if name.startswith("RMBS"):
        return "workbook"
    return "csv"


def cell(v):
    if v is True:
        return "true"
    if v is False:
        return "false"
    return v


def clean(rows, width):
    out = []
    for r in rows:
        b = [(r[i] if i < len(r) else None) for i in range(width)]
        b = ["" if c is None else c for c in b]
        if any(c != "" for c in b):
            out.append(b)
    seen, kept = set(), []
    for b in out:
        if tuple(b) not in seen:
            seen.add(tuple(b))
            kept.append(b)
    return kept


def sheets(data_dir, key):
    """(request_id, item_id, sheet_name) -> grid of text cells, for every readable sheet; key is values or text."""
    docs = {(r["request_id"], r["item_id"], r["sheet_name"]): _json(r["body"] or "null") for r in table(data_dir, "sheet_ranges")}
    return {k: [[cell(c) for c in row] for row in doc[key]] for k, doc in docs.items() if _grid_ok(doc, key)}


def documents(data_dir):
    """(request_id, item_id) -> content and its text (None if it is not UTF-8), for every CSV document."""
    out = {}
    for r in table(data_dir, "csv_files"):
        try:
            out[r["request_id"], r["item_id"]] = r["content"], r["content"].decode("utf-8")
        except UnicodeDecodeError:
            out[r["request_id"], r["item_id"]] = r["content"], None
    return out


def records(text):
    return [r if r else [""] for r in csv.reader(io.StringIO(text, newline=""), strict=False)]


def price_file_rows(data_dir):
    """(request_id, file_name) -> kept rows, for every readable price file of every run."""
    return {k: clean(grid[1 if rte == "workbook" else 4 :], NINE) for k, (rte, grid, _) in price_grids(data_dir).items()}


def price_grids(data_dir):
    """(request_id, file_name) -> route, all rows and sheet width, for every readable price file of every run."""
    ranges = {(r["request_id"], r["item_id"], r["sheet_name"]): r["body"] for r in table(data_dir, "sheet_ranges")}
    meta = {(r["request_id"], r["item_id"]): r["body"] for r in table(data_dir, "item_metadata")}
    docs = {(r["request_id"], r["item_id"]): r for r in table(data_dir, "csv_files")}
    out = {}
    for run in table(data_dir, "run_requests"):
        rid = run["request_id"]
        files = manifest_files(run["input1"]) or {}
        for name, f in files.items():
            if f["route"] == "workbook":
                body = ranges.get((rid, f["item_id"], "Pricing"))
                if body is None:
                    continue
                doc = _json(body)
                if not _grid_ok(doc, "values"):
                    continue
                rows = [[cell(c) for c in r] for r in doc["values"]]
                out[(rid, name)] = "workbook", rows, int(doc["columnCount"])
            elif f["route"] == "csv":
                m = meta.get((rid, f["item_id"]))
                d = docs.get((rid, f["item_id"]))
                if m is None or d is None:
                    continue
                mdoc = _json(m)
                if not isinstance(mdoc, dict) or "error" in mdoc:
                    continue
                url = mdoc.get("@microsoft.graph.downloadUrl")
                if url is None or url != d["download_url"]:
                    continue
                try:
                    text = d["content"].decode("utf-8")
                except UnicodeDecodeError:
                    continue
                out[(rid, name)] = "csv", records(text), None
    return out


def replay(price_store, runs_in_order, rows_by_run_type):
    """Apply runs one at a time: each run replaces the Type partitions it loads."""
    table_rows = [dict(r) for r in price_store]
    for rid, types in runs_in_order:
        for t in types:
            table_rows = [r for r in table_rows if r["Type"] != t]
            table_rows.extend(rows_by_run_type[(rid, t)])
    return table_rows


def _type_of(name, rte):
    if rte == "workbook":
        marker, ext = "- ", ".xlsx"
    else:
        marker, ext = "Price", ".csv"
    if marker not in name:
        return None
    raw = name.split(marker, 1)[1].split(marker, 1)[0].split(ext, 1)[0]
    if raw == "":
        return None
    return raw[0].upper() + raw[1:].lower()


def _json(body):
    try:
        return json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None


def _grid_ok(doc, key):
    return isinstance(doc, dict) and "error" not in doc and isinstance(doc.get(key), list)


def validation(data_dir):
    """request_id -> sorted reasons, following the validation rules file by file."""
    ranges = {(r["request_id"], r["item_id"], r["sheet_name"]): r["body"] for r in table(data_dir, "sheet_ranges")}
    listings = {(r["request_id"], r["item_id"]): r["body"] for r in table(data_dir, "sheet_listings")}
    meta = {(r["request_id"], r["item_id"]): r["body"] for r in table(data_dir, "item_metadata")}
    docs = {(r["request_id"], r["item_id"]): r for r in table(data_dir, "csv_files")}
    out = {}
    for run in table(data_dir, "run_requests"):
        rid = run["request_id"]
        reasons = set()
        try:
            doc = json.loads(run["input1"])
        except ValueError:
            doc = None
        if not isinstance(doc, list) or not doc or not all(isinstance(e, str) for e in doc):
            out[rid] = ["bad_json"]
            continue
        if any(len(e.split("->")) != 2 for e in doc):
            out[rid] = ["bad_entry"]
            continue
        files = manifest_files(run["input1"])
        as_of = run["as_of"]
        lookups = sorted((f["pos"], n) for n, f in files.items() if f["route"] == "lookup")
        if lookups:
            as_of = None
            item = files[lookups[0][1]]["item_id"]
            body = listings.get((rid, item))
            ldoc = _json(body) if body is not None else None
            if body is None:
                reasons.add("missing_response")
            elif not _grid_ok(ldoc, "value"):
                reasons.add("error_response")
            else:
                names = [v["name"] for v in ldoc["value"]]
                if "PricingDays" not in names or "SycodeToExclude" not in names:
                    reasons.add("missing_sheet")
                picks = {}
                for i, n in enumerate(names):
                    if n == "PricingDays":
                        picks["pricing_days"] = n
                    elif n == "SycodeToExclude":
                        picks["exclusions"] = n
                    else:
                        picks["traders"] = n
                for target, sheet in picks.items():
                    rb = ranges.get((rid, item, sheet))
                    rdoc = _json(rb) if rb is not None else None
                    key = "text" if target == "pricing_days" else "values"
                    if rb is None:
                        reasons.add("missing_response")
                    elif not _grid_ok(rdoc, key):
                        reasons.add("error_response")
                    elif target == "pricing_days":
                        rows = clean(rdoc["text"][1:], 3)
                        if rows:
                            as_of = rows[0][0]
        has_price = False
        for name, f in files.items():
            if f["route"] == "lookup":
                continue
            has_price = True
            if _type_of(name, f["route"]) is None:
                reasons.add("bad_type")
            if f["route"] == "workbook":
                rb = ranges.get((rid, f["item_id"], "Pricing"))
                rdoc = _json(rb) if rb is not None else None
                if rb is None:
                    reasons.add("missing_response")
                elif not _grid_ok(rdoc, "values"):
                    reasons.add("error_response")
                else:
                    width = int(rdoc.get("columnCount"))
                    if width != NINE:
                        reasons.add("bad_width")
                    if not clean([[cell(c) for c in r] for r in rdoc["values"][1:]], NINE):
                        reasons.add("no_data")
            else:
                mb = meta.get((rid, f["item_id"]))
                mdoc = _json(mb) if mb is not None else None
                if mb is None:
                    reasons.add("missing_response")
                    continue
                if not isinstance(mdoc, dict) or "error" in mdoc:
                    reasons.add("error_response")
                    continue
                url = mdoc.get("@microsoft.graph.downloadUrl")
                d = docs.get((rid, f["item_id"]))
                if url is None or d is None or d["download_url"] != url:
                    reasons.add("missing_response")
                    continue
                try:
                    text = d["content"].decode("utf-8")
                except UnicodeDecodeError:
                    reasons.add("bad_utf8")
                    continue
                recs = [r if r else [""] for r in csv.reader(io.StringIO(text, newline=""), strict=False)]
                header = recs[3] if len(recs) > 3 else None
                if header is None or len(header) != NINE or any(any(c != "" for c in r[NINE:]) for r in recs[4:]):
                    reasons.add("bad_width")
                if not clean(recs[4:], NINE):
                    reasons.add("no_data")
        if has_price and as_of is None:
            reasons.add("no_as_of")
        out[rid] = sorted(reasons)
    return out


def lookup_batches(data_dir):
    """(request_id, target) -> distinct clean rows in sheet order, for every run's first lookup file."""
    return {k: clean(rows, 3 if k[1] == "pricing_days" else 2) for k, rows in lookup_rows(data_dir).items()}


def lookup_rows(data_dir):
    """(request_id, target) -> all rows below the header, for every run's first lookup file."""
    ranges = {(r["request_id"], r["item_id"], r["sheet_name"]): r["body"] for r in table(data_dir, "sheet_ranges")}
    listings = {(r["request_id"], r["item_id"]): r["body"] for r in table(data_dir, "sheet_listings")}
    out = {}
    for run in table(data_dir, "run_requests"):
        rid = run["request_id"]
        files = manifest_files(run["input1"]) or {}
        lookups = sorted((f["pos"], f["item_id"]) for f in files.values() if f["route"] == "lookup")
        if not lookups:
            continue
        item = lookups[0][1]
        ldoc = _json(listings.get((rid, item)) or "null")
        if not _grid_ok(ldoc, "value"):
            continue
        picks = {}
        for n in [v["name"] for v in ldoc["value"]]:
            target = {"PricingDays": "pricing_days", "SycodeToExclude": "exclusions"}.get(n, "traders")
            picks[target] = n
        for target, sheet in picks.items():
            rdoc = _json(ranges.get((rid, item, sheet)) or "null")
            key = "text" if target == "pricing_days" else "values"
            if not _grid_ok(rdoc, key):
                continue
            out[(rid, target)] = [[cell(c) for c in r] for r in rdoc[key][1:]]
    return out
