"""Manifest operators: decode, split, reduce and route each run's ``file name->item id`` list.

A run's manifest is one JSON array in the run's row. It is decoded in place (a variant parse
that rejects anything but an array of strings), exploded into one row per entry with its
position, and reduced to one file per name with ``groupBy(request_id, file_name)``: the last
entry's id and the first entry's position (``max_by`` / ``min``, partially aggregated before
the shuffle). All entries of a run sit in one row, so a stream's micro-batch can be routed on
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.config import DEFAULT_CONFIG, IngestConfig
from gridmill.functions.names import type_for_route

ENTRY_DELIMITER = "->"


def with_manifest(runs: DataFrame, cfg: IngestConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the decoded manifest to each run row.

    Added columns:
      entries   array<string>: the decoded JSON array; NULL unless ``input1`` is a JSON
                array whose elements are all strings.
      json_ok   the array decoded and is not empty.
      entry_ok  every entry has exactly one ``->``.
    """
    doc = F.expr("try_parse_json(input1)")
    strings = F.expr("try_variant_get(try_parse_json(input1), '$', 'array<string>')")
    entries = F.when(
        doc.isNotNull()
        & (F.expr("schema_of_variant(try_parse_json(input1))") == "ARRAY<STRING>")
        & ~F.exists(strings, lambda e: e.isNull()),
        strings,
    )
    out = runs.withColumn("entries", entries)
    out = out.withColumn("json_ok", F.coalesce(F.size("entries") > 0, F.lit(False)))
    # An entry splits cleanly when it holds the delimiter exactly once.
    once = F.forall("entries", lambda e: (F.size(F.split(e, ENTRY_DELIMITER, -1)) == 2))
    return out.withColumn("entry_ok", F.coalesce(once, F.lit(False)))


def split_entries(manifested: DataFrame) -> DataFrame:
    """One row per entry: file_name and item_id when it splits into exactly two parts."""
    rows = manifested.select("request_id", F.posexplode("entries").alias("pos", "entry"))
    parts = F.split(F.col("entry"), ENTRY_DELIMITER, -1)
    ok = F.size(parts) == 2
    return rows.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.when(ok, F.get(parts, 0)).otherwise(F.col("entry")).alias("file_name"),
        F.when(ok, F.get(parts, 1)).alias("item_id"),
        ok.alias("ok"),
    )


def manifest_files(manifested: DataFrame, cfg: IngestConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per run and distinct file name: request_id, file_name, item_id, pos, route, type.

    Only runs whose every entry splits cleanly take part. A repeated name keeps the id of its
    last entry and the position of its first.
    """
    ok = manifested.where(F.col("json_ok") & F.col("entry_ok"))
    entries = split_entries(ok)
    files = entries.groupBy("request_id", "file_name").agg(
        F.max_by("item_id", "pos").alias("item_id"), F.min("pos").alias("pos")
    )
    route = routing_rule(F.col("file_name"), cfg)
    return files.select(
        "request_id",
        "file_name",
        "item_id",
        "pos",
        route.alias("route"),
        type_for_route(F.col("file_name"), route, cfg).alias("type"),
    )


def routing_rule(name, cfg: IngestConfig = DEFAULT_CONFIG):
    """Case-sensitive prefixes on the untrimmed name: lookup workbook, price workbook, else CSV."""
    return (
        F.when(name.startswith(cfg.lookup_prefix), F.lit("lookup"))
        .when(name.startswith(cfg.workbook_prefix), F.lit("workbook"))
        .otherwise(F.lit("csv"))
    )


def extension_rule(name, cfg: IngestConfig = DEFAULT_CONFIG):
    """Alternative routing: ``.xlsx`` names are workbooks, everything else is CSV."""
    return F.when(name.endswith(cfg.workbook_extension), F.lit("workbook")).otherwise(F.lit("csv"))


def manifest_entries(manifested: DataFrame) -> DataFrame:
    """One row per decoded manifest entry: request_id, pos, entry."""
    return manifested.select(
        "request_id", F.posexplode("entries").alias("pos", "entry")
    ).select("request_id", F.col("pos").cast("int").alias("pos"), "entry")


def repeated_names(manifested: DataFrame, files: DataFrame) -> DataFrame:
    """File names a run lists more than once, with every id in position order and the id kept.

    ``files`` are the run's reduced files (one per name); only runs present there count.
    """
    entries = split_entries(manifested.where(F.col("json_ok") & F.col("entry_ok")))
    grouped = entries.groupBy("request_id", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("pos", "item_id"))).alias("ids")
    )
    rep = grouped.where(F.col("n") > 1).join(files.select("request_id", "file_name", F.col("item_id").alias("kept_id")), ["request_id", "file_name"])
    return rep.select("request_id", "file_name", F.transform("ids", lambda x: x["item_id"]).alias("ids"), "kept_id")


def first_lookup(files: DataFrame) -> DataFrame:
    """Per run, the lookup-route file with the smallest position: request_id, file_name, item_id."""
    lk = files.where(F.col("route") == "lookup")
    first = lk.groupBy("request_id").agg(F.min_by(F.struct("file_name", "item_id"), "pos").alias("f"))
    return first.select("request_id", "f.file_name", "f.item_id")
