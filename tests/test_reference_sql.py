from collections import Counter

import duckdb
import pytest

from gridmill import jobs
from gridmill.reference_sql import QUERIES

TABLES = ["run_requests", "item_metadata", "sheet_listings", "sheet_ranges", "csv_files", "price_store", "trader_store", "exclusion_store"]


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    cols, want = _duck(data_dir, QUERIES[name])
    got = getattr(jobs, name)(spark, data_dir).select(*cols).collect()
    assert Counter(tuple(r) for r in got) == Counter(want)
