"""Rows of one sheet are cleaned and compared inside the sheet."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from gridmill import jobs
from gridmill.operators.grid import clean_rows, distinct_rows


def test_distinct_rows_keep_their_order_and_cells(spark):
    plain = [["b", ""], ["a", "x"], ["b", ""], ["", "b"], ["a", "x"]]
    separators = [["a\x1fb", "c"], ["a", "b\x1fc"], ["a\x1fb", "c"]]
    df = spark.createDataFrame([(0, plain), (1, separators), (2, []), (3, plain[:2])], "i int, rows array<array<string>>")
    found = {r.i: r.rows for r in df.select("i", distinct_rows(F.col("rows"), 2).alias("rows")).collect()}
    assert found == {0: [["b", ""], ["a", "x"], ["", "b"]], 1: separators[:2], 2: [], 3: plain[:2]}


def test_clean_rows_have_one_width(spark):
    rows = [["a"], ["b", None], ["c", "d", "e"], [None, ""], ["", "", "f"], []]
    df = spark.createDataFrame([(rows,)], "rows array<array<string>>")
    assert df.select(clean_rows(F.col("rows"), 2)).first()[0] == [["a", ""], ["b", ""], ["c", "d"]]


def test_rows_stay_with_their_file(spark, sf_small):
    """Repeated rows of a file are found in its document, so no row is shuffled."""
    plan = io.StringIO()
    with redirect_stdout(plan):
        jobs.distinct_per_file(spark, sf_small).explain()
    assert "Exchange" not in plan.getvalue()


def test_missing_cells_are_filled_whatever_stands_beside_them(spark):
    rows = [["a\x1fb", None], ["\x1f", None], [None, "\x1f"], ["c", "d"]]
    df = spark.createDataFrame([(rows,)], "rows array<array<string>>")
    assert df.select(clean_rows(F.col("rows"), 2)).first()[0] == [["a\x1fb", ""], ["\x1f", ""], ["", "\x1f"], ["c", "d"]]
