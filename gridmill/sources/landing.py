"""Landing documents as files and reading them back with Spark's JSON file reader.

Spark's JSON *file* reader keeps a number token's text exactly when it is read into a string
column (``98.8480`` stays ``98.8480``); ``from_json`` and the other JSON functions re-render
numbers and lose digits. So the used-range bodies a run needs are landed as JSON-lines files,
one document per line with its key, and read back with an explicit schema. The write is also
the point where the plan's lineage is cut: later stages re-read the landed files, never the
response table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents in one landed file. Compressed files can't be split, so many small ones keep all tasks busy.
FILE_DOCUMENTS = 2000

KEY_SCHEMA = "struct<request_id:bigint,item_id:string,sheet_name:string>"
RANGE_BODY_SCHEMA = "struct<columnCount:int,values:array<array<string>>,text:array<array<string>>,error:struct<code:string>>"


def land_json_lines(bodies: DataFrame, key_cols: list[str], body_col: str, path: str) -> None:
    """Write each row as one JSON line ``{"k": {keys}, "b": <body as landed>}``.

    The body is embedded as raw JSON text, not re-encoded, so its number tokens reach the
    reader unchanged. Line breaks can only occur between JSON tokens (inside strings they are
    escaped), so they are turned into spaces to keep one document per line.
    """
    line = F.concat(
        F.lit('{"k":'),
        F.to_json(F.struct(*key_cols)),
        F.lit(',"b":'),
        F.regexp_replace(F.col(body_col), r"[\r\n]", " "),
        F.lit("}"),
    )
    lines = bodies.select(line.alias("value")).write.mode("errorifexists")
    lines.option("compression", "snappy").option("maxRecordsPerFile", FILE_DOCUMENTS).text(path)


# The keys (a flat object of strings, numbers and booleans) of a line whose body is not valid JSON;
# the reader returns no fields for such a line.
_KEY_PREFIX = r'^\{"k":(\{(?:"(?:[^"\\]|\\.)*+"|[^"{}]++)*+\}),"b":'


def read_landed_ranges(spark: SparkSession, path: str, key_schema: str = KEY_SCHEMA) -> DataFrame:
    """Landed used-range documents: their key columns and the parsed body ``b``.

    A line whose body is not valid JSON keeps its keys and gets a NULL ``b``.
    """
    schema = f"k {key_schema}, b {RANGE_BODY_SCHEMA}, _corrupt string"
    df = spark.read.schema(schema).option("columnNameOfCorruptRecord", "_corrupt").json(path)
    key = F.when(
        F.col("_corrupt").isNull(), F.col("k")
    ).otherwise(F.from_json(F.regexp_extract("_corrupt", _KEY_PREFIX, 1), key_schema))
    return df.select(
        key.alias("k"), F.when(F.col("_corrupt").isNull(), F.col("b")).alias("b")
    ).where(F.col("k").isNotNull()).select("k.*", "b")
