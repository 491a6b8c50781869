from gridmill.session import new_work_dir
from gridmill.sources.landing import land_json_lines, read_landed_ranges


def test_number_tokens_survive_landing(spark):
    # Made-up used-range bodies: number tokens must come back exactly as written.
    good = '{"rowCount":2,"columnCount":4,"values":[["a","b","c","d"],[98.8480, 100, 12345678.9, true]],"text":[["a"]]}'
    err = '{"error": {"code": "itemNotFound"}}'
    cut = '{"values": [["x", 1'
    spaced = '{"values":\n [["q", 1.50]]}'
    df = spark.createDataFrame(
        [(1, "i1", "Pricing", good), (2, 'i"2', "She}et", err), (3, "i3", "Pricing", cut), (4, "i4", "P", spaced)],
        "request_id bigint, item_id string, sheet_name string, body string",
    )
    path = new_work_dir(spark, "test-landing")
    land_json_lines(df, ["request_id", "item_id", "sheet_name"], "body", path)
    back = {r.request_id: r for r in read_landed_ranges(spark, path).collect()}
    assert back[1].b.values[1] == ["98.8480", "100", "12345678.9", "true"]
    assert back[1].b.columnCount == 4
    assert back[2].item_id == 'i"2' and back[2].sheet_name == "She}et" and back[2].b.error.code == "itemNotFound"
    assert back[3].item_id == "i3" and back[3].b is None
    assert back[4].b.values == [["q", "1.50"]]
