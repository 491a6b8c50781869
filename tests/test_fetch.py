import glob
import hashlib
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from gridmill import jobs
from gridmill.session import new_work_dir
from gridmill.sources.fetch import DocumentLanding, fetch_run_documents
from tests import brute

WANTED = "request_id bigint, item_id string, kind string, sheet_name string, location string"


def _opener(documents, log, stop_at=()):
    """Serves made-up or landed documents by run, item, kind and place, and notes each opening in a folder."""

    def open_document(d):
        key = d["request_id"], d["item_id"], d["kind"], d["sheet_name"] or (d["location"] if d["kind"] == "content" else "")
        with tempfile.NamedTemporaryFile("w", dir=log, delete=False) as note:
            note.write(repr(key))
        if key[1] in stop_at:
            raise KeyboardInterrupt("the job is stopped here")
        if documents.get(key) == "unreachable":
            raise OSError("no answer")
        return documents.get(key)

    return open_document


def _opened(log):
    return Counter(open(os.path.join(log, name)).read() for name in os.listdir(log))


def test_a_stopped_fetch_goes_on_where_it_was(spark):
    documents = {(i % 3, f"i{i}", "metadata", ""): bytes([i]) * i for i in range(40)}
    documents[0, "bad", "metadata", ""] = "unreachable"
    keys = [*documents, (1, "gone", "metadata", "")]
    wanted = spark.createDataFrame([(*k[:3], None, "x") for k in keys], WANTED)
    log, landing = tempfile.mkdtemp(prefix="opened-"), DocumentLanding(spark, new_work_dir(spark, "test-fetch"))
    with pytest.raises(PythonException):
        landing.fetch(wanted, _opener(documents, log, stop_at=("i17", "i31")), per_batch=6, partitions=2)
    landed = landing.documents().count()
    landing.fetch(wanted, _opener(documents, log), per_batch=6, partitions=2)
    rows = {(r.request_id, r.item_id, r.kind, ""): r for r in landing.documents().collect()}
    assert {k: bytes(r.body) for k, r in rows.items()} == {k: v for k, v in documents.items() if isinstance(v, bytes)}
    assert all(r.n_bytes == len(r.body) and r.sha256 == hashlib.sha256(r.body).hexdigest() for r in rows.values())
    assert landing.documents().count() == 40 and landed < 40
    times = _opened(log)
    assert max(times.values()) <= 2 and sum(times[repr(k)] == 2 for k in rows) <= 12  # those of one batch at most
    assert {(r.item_id, r.error) for r in landing.failures().collect()} == {("bad", "OSError: no answer")}
    before = len(os.listdir(log))
    documents[0, "bad", "metadata", ""] = b"back"
    landing.fetch(wanted, _opener(documents, log), partitions=2)
    assert len(os.listdir(log)) == before + 2 and landing.failures().isEmpty()


def test_landed_files_can_be_read_in_small_pieces(spark):
    """A reader holds a row group's documents at once, so a large landing has many of them."""
    folder = new_work_dir(spark, "test-groups")
    wanted = spark.range(600).selectExpr("id as request_id", "'i' as item_id", "'content' as kind", "null as sheet_name", "'x' as location")
    DocumentLanding(spark, folder).fetch(wanted, lambda document: os.urandom(50_000), partitions=1)
    files = [pq.ParquetFile(f) for f in glob.glob(f"{folder.removeprefix('file:')}/batch-*/*.parquet")]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 600 and max(g.total_byte_size for g in groups) <= 16 << 20


def test_all_documents_of_the_runs_land_with_their_bytes(spark, odd_dir):
    documents = {}
    for name, kind in (("sheet_listings", "listing"), ("item_metadata", "metadata")):
        documents |= {(r["request_id"], r["item_id"], kind, ""): r["body"].encode() for r in brute.table(odd_dir, name)}
    for r in brute.table(odd_dir, "sheet_ranges"):
        documents[r["request_id"], r["item_id"], "sheet", r["sheet_name"]] = r["body"].encode()
        if r["sheet_name"] == "Pricing":
            documents[r["request_id"], r["item_id"], "range", ""] = r["body"].encode()
    documents |= {(r["request_id"], r["item_id"], "content", r["download_url"]): r["content"] for r in brute.table(odd_dir, "csv_files")}
    first = jobs.request_locations(spark, odd_dir)
    log = tempfile.mkdtemp(prefix="opened-")
    got = fetch_run_documents(first, _opener(documents, log), new_work_dir(spark, "test-fetch")).collect()
    follow = jobs.fetch_follow_up_documents(spark, odd_dir)
    named = Counter(tuple(r) for r in follow.collect())
    assert Counter(tuple(r) for r in got if r.kind in ("sheet", "content")) == named
    asked = {(r.request_id, r.item_id, r.kind, r.location) for r in first.collect()}
    assert {(r.request_id, r.item_id, r.kind, r.location) for r in got if r.kind not in ("sheet", "content")} == asked
    for r in got:
        body = documents.get((r.request_id, r.item_id, r.kind, r.sheet_name or (r.location if r.kind == "content" else "")))
        assert (r.n_bytes, r.sha256) == ((len(body), hashlib.sha256(body).hexdigest()) if body is not None else (None, None))
    assert set(_opened(log).values()) == {1}
