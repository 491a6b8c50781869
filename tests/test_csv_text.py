import csv
import io

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridmill.functions.csv_text import csv_records


def _python_records(text):
    """Reference split with Python's csv module; an empty record is one empty cell."""
    rows = list(csv.reader(io.StringIO(text, newline=""), strict=False))
    return [r if r else [""] for r in rows]


def _spark_records(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", csv_records(F.col("t")).alias("g")).collect()
    return {r.i: [list(x) for x in r.g] for r in out}


def test_golden_document(spark):
    # Made-up price report: preamble with a blank record, quoted commas, doubled quotes,
    # a blank record, a short record and a quoted line break.
    text = (
        "Price report\r\n\r\nPrepared by desk,,\r\n"
        "Geneva Sycode,CUSIP,ISIN,IDC,PD,Avg Broker PX,AGMark,Action,Reason\r\n"
        'SY1,000000007,,101.50,100,,101,Keep,"stale, ""checked"""\r\n'
        ",,,,,,,,\r\nSY2,000000008\r\n"
        'SY3,000000009,,99,99,,99,Move,"line one\nline two"\r\n'
    )
    got = _spark_records(spark, [text])[0]
    assert got[1] == [""]
    assert got[4][8] == 'stale, "checked"'
    assert got[6] == ["SY2", "000000008"]
    assert got[7][8] == "line one\nline two"
    assert len(got) == 8


def test_edge_documents_match_python_csv(spark):
    texts = ["", "\n", "a", "a\n", "a\r\nb\rc\n", ',a,"q"x,', ' sp , "x" ', '"a""b",c\r\n\r\n', "x,\n,\n"]
    got = _spark_records(spark, texts)
    for i, t in enumerate(texts):
        assert got[i] == _python_records(t), repr(t)


def test_landed_documents_match_python_csv(spark, sf_mid):
    table = pq.read_table(f"{sf_mid}/csv_files.parquet", columns=["content"]).to_pylist()
    texts = []
    for row in table:
        try:
            texts.append(row["content"].decode("utf-8"))
        except UnicodeDecodeError:
            continue
    got = _spark_records(spark, texts)
    for i, t in enumerate(texts):
        assert got[i] == _python_records(t)
