import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from gridmill.functions.csv_text import csv_records
from gridmill.session import new_work_dir
from gridmill.sources.large_csv import read_large_csv

# Made-up records with everything that makes a line break ambiguous.
CELLS = ["", "a", " b ", '"x"', '"line\nbreak"', '"a,""b""\r\nc"', '5" pipe', '"\n\n"', '"" tail', "é", '"q" t"', '"\r"']


def _text(seed, n, breaks=("\n", "\r\n", "\r")):
    rng = random.Random(seed)
    return "".join(",".join(rng.choices(CELLS, k=rng.randint(1, 4))) + rng.choice(breaks) for _ in range(n))


def _file(spark, text):
    """A folder with ``text`` as its only file."""
    path = new_work_dir(spark, "test-csv")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(path)
    return path  # the writer ends the file with a line feed


def _rows(df):
    rows = [(r.row_idx, list(r.cells)) for r in df.collect()]
    assert sorted(i for i, _ in rows) == list(range(len(rows)))
    return [cells for _, cells in sorted(rows)]


@pytest.mark.parametrize("lines_per_block", [1, 2, 3, 7, 1000])
def test_rows_do_not_depend_on_blocks(spark, lines_per_block):
    text = _text(lines_per_block, 60)
    want = [r or [""] for r in csv.reader(io.StringIO(text + "\n", newline=""))]
    assert _rows(read_large_csv(spark, _file(spark, text), lines_per_block)) == want


@pytest.mark.parametrize("tail", ['x,"never closed\na,b\n\n"",c', '"', 'a,"b""\nc', '"a\nb","never\n\nx,"""",y'])
def test_a_quote_that_is_never_closed_is_text(spark, tail):
    text = _text(5, 20) + tail
    whole = spark.createDataFrame([(text + "\n",)], "t string").select(F.explode(csv_records(F.col("t")))).collect()
    for lines_per_block in (2, 1000):
        assert _rows(read_large_csv(spark, _file(spark, text), lines_per_block)) == [list(r[0]) for r in whole]


def test_an_empty_file_has_no_records(spark):
    path = new_work_dir(spark, "test-csv")
    spark.createDataFrame([], "value string").coalesce(1).write.text(path)
    assert read_large_csv(spark, path).collect() == []


def test_a_file_in_many_splits(spark):
    """Spark cuts the file every few hundred bytes, in the middle of lines and cells."""
    text = _text(9, 400, ("\n", "\r\n"))
    path, size = _file(spark, text), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert _rows(read_large_csv(spark, path, 5)) == [r or [""] for r in csv.reader(io.StringIO(text + "\n", newline=""))]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
