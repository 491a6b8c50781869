from pyspark.sql import functions as F

from gridmill.functions.names import capitalize_first, type_for_route


def test_type_from_names(spark):
    rows = [
        ("RMBS - day1.xlsx", "workbook", "Day1"),
        ("RMBS - month END.xlsx", "workbook", "Month end"),
        ("RMBS - a - b.xlsx", "workbook", "A "),
        ("RMBS.xlsx", "workbook", None),
        ("RMBS - Day1 .xlsx", "workbook", "Day1 "),
        ("PricePOST.csv", "csv", "Post"),
        ("Price01.csv", "csv", "01"),
        ("PriceMonth end.csv", "csv", "Month end"),
        ("Price.csv", "csv", None),
        ("notes.csv", "csv", None),
        ("Lookup.xlsx", "csv", None),
        ("PriceA\"b.csv", "csv", "A\"b"),
        ("Pricex.cs.csv", "csv", "X.cs"),
    ]
    df = spark.createDataFrame(rows, "name string, route string, want string")
    got = df.select("want", type_for_route(F.col("name"), F.col("route")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_capitalize_keeps_later_words_lower(spark):
    df = spark.createDataFrame([("month END",), ("día1",), ("01",), ("x",)], "s string")
    got = [r.t for r in df.select(capitalize_first(F.col("s")).alias("t")).collect()]
    assert got == ["Month end", "Día1", "01", "X"]
