"""Reading one CSV file that is too large for a single task.

Whether a line break ends a record depends on all quotes before it, so a file can't just be cut into
lines. Seen from its start, though, a line is in one of two states: a record begins there, or it goes on
inside a quoted cell. How a line changes the state can be told from the line alone. So every line is
judged on its own, the changes are added up within blocks of lines and then over the blocks, and each
record is put together from its lines. The text is shuffled once, by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.functions.csv_text import csv_records
from gridmill.session import write_table

# A whole cell inside one line. A quote at its start must be closed; elsewhere quotes are plain text.
_CELL = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r]*+'
_MORE = rf"(?:[,\r]{_CELL})*+\z"
#: Lines that leave no quote open: of those where a record begins, and of those inside a quoted cell.
CLOSED_FROM_START = rf"\A{_CELL}{_MORE}"
CLOSED_FROM_QUOTE = rf'\A(?:[^"]++|"")*+"[^,\r]*+{_MORE}'
#: Lines inside a quoted cell that don't end it.
INSIDE = r'\A(?:[^"]++|"")*+\z'

BLOCK = ["split", "chunk"]


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _lines(spark: SparkSession, path: str, lines_per_block: int, plain_from: tuple[int, int] | None) -> DataFrame:
    """The file's lines with their block (split, chunk), their place, and how they change the state.

    The state is 1 inside a quoted cell, else 0. A line sets it to ``fixed``, or turns it around, or keeps it.
    From ``plain_from`` on, quotes that nothing closes are plain text.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place")
    )
    from_start, from_quote = _flag(~F.col("value").rlike(CLOSED_FROM_START)), _flag(~F.col("value").rlike(CLOSED_FROM_QUOTE))
    lines = lines.select("*", F.floor(F.col("place") / lines_per_block).alias("chunk"), from_start.alias("from_start"), from_quote.alias("from_quote"))
    fixed = F.when(F.col("from_start") == F.col("from_quote"), F.col("from_start"))
    if plain_from:
        fixed = F.when(F.struct("split", "place") >= F.struct(*[F.lit(v).cast("long") for v in plain_from]), 0).otherwise(fixed)
    return lines.withColumn("fixed", fixed).withColumn("turns", _flag(F.col("fixed").isNull() & (F.col("from_start") == 1)))


def _with_states(rows: DataFrame, order: Window, at_first: Column) -> DataFrame:
    """Rows with ``state``, the state before each of them; ``at_first`` is the one before the first.

    ``base`` is the last fixed state, carried back over all turns before it, so that the turns up to any
    later row lead from it to that row's state.
    """
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("turned", F.coalesce(F.sum("turns").over(before), F.lit(0)).cast("int") % 2)
    rows = rows.withColumn("base", F.col("fixed").bitwiseXOR(F.col("turned")))
    return rows.withColumn("state", F.coalesce(F.last("base", ignorenulls=True).over(before), at_first).bitwiseXOR(F.col("turned")))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row per block: the state that it begins with, whether its last record goes on in the next
    block, and the block in which the record began that its first lines belong to."""
    in_block = _with_states(lines, Window.partitionBy(*BLOCK).orderBy("place"), F.lit(1))
    last_fixed = F.max(F.when(F.col("base").isNotNull(), F.struct("place", "base")))["base"]
    blocks = in_block.groupBy(*BLOCK).agg(
        last_fixed.alias("base"), (F.sum("turns") % 2).cast("int").alias("turns"), F.min("state").alias("least_state")
    )
    blocks = blocks.withColumn("fixed", F.col("base").bitwiseXOR(F.col("turns")))
    blocks = blocks.withColumn("turns", F.when(F.col("fixed").isNull(), F.col("turns")).otherwise(0))
    order = Window.orderBy(*BLOCK)  # one small row for each block of lines
    blocks = _with_states(blocks, order, F.lit(0))
    begins = (F.col("state") == 0) | (F.col("least_state") == 0)
    owner = F.last(F.when(begins, F.struct(*BLOCK)), ignorenulls=True)
    return blocks.select(
        *BLOCK,
        F.col("state").alias("first_state"),
        (F.coalesce("fixed", F.col("state").bitwiseXOR(F.col("turns"))) == 1).alias("stays_open"),
        owner.over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("owner"),
    )


def read_large_csv(spark: SparkSession, path: str, lines_per_block: int = 200_000) -> DataFrame:
    """The records of one CSV file of any size: row_idx, counted from 0 over the whole file, and cells.

    The rules are those of ``csv_records``, and the rows don't depend on where the file is divided. A
    task holds a block of lines at most, or one longer record. A file without any line feed is one line.
    """
    lines = _lines(spark, path, lines_per_block, None)
    blocks = write_table(_blocks(lines), "csv-blocks")
    end = blocks.orderBy(F.desc("split"), F.desc("chunk")).select("stays_open").first()
    order = Window.partitionBy(*BLOCK).orderBy("place")
    if end and end["stays_open"]:
        # The last quote that opens a cell is never closed, so it and all after it is plain text.
        opens = (F.col("state") == 0) | ~F.col("value").rlike(INSIDE)
        stated = _with_states(lines.join(blocks, BLOCK), order, F.col("first_state"))
        last = stated.where(opens).agg(F.max(F.struct("split", "place")).alias("last")).first()["last"]
        lines = _lines(spark, path, lines_per_block, tuple(last))
        blocks = write_table(_blocks(lines), "csv-blocks")

    stated = _with_states(lines.join(blocks, BLOCK), order, F.col("first_state"))
    numbered = stated.withColumn("record", F.sum(1 - F.col("state")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    text = F.concat(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda line: line["value"]), "\n"), F.lit("\n"))
    records = numbered.groupBy(*BLOCK, "record").agg(text.alias("text"), F.first("stays_open").alias("stays_open"), F.first("owner").alias("owner"))
    whole = Window.partitionBy(*BLOCK)
    records = records.withColumn("open", F.col("stays_open") & (F.col("record") == F.max("record").over(whole)))
    complete = (F.col("record") > 0) & ~F.col("open")
    records = records.withColumn("grid", F.when(complete, csv_records(F.col("text")))).withColumn("size", F.when(complete, F.size("grid")).otherwise(0))
    earlier = F.sum("size").over(whole.orderBy("record").rowsBetween(Window.unboundedPreceding, -1))
    records = records.withColumn("earlier", F.coalesce(earlier, F.lit(0))).withColumn("text", F.when(~complete, F.col("text")))
    records = write_table(records.select(*BLOCK, "record", "open", "owner", "size", "earlier", "grid", "text"), "csv-records")

    # Records over several blocks: their beginning, and the first lines of the blocks after it.
    parts = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*BLOCK, "text"))), lambda part: part["text"]), "")
    rests = records.where("record = 0").groupBy("owner").agg(parts.alias("rest")).select("owner.*", "rest")
    crossing = records.where("open and record > 0").join(rests, BLOCK, "left")
    crossing = crossing.withColumn("grid", csv_records(F.concat("text", F.coalesce("rest", F.lit(""))))).withColumn("size", F.size("grid"))
    columns = [*BLOCK, "earlier", "size", "grid"]
    crossing = write_table(crossing.select(*columns), "csv-crossing")
    found = records.where("record > 0 and not open").select(*columns).unionByName(crossing)
    totals = found.groupBy(*BLOCK).agg(F.sum("size").alias("total"))
    first = F.coalesce(F.sum("total").over(Window.orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = found.join(write_table(totals.select(*BLOCK, first.alias("first")), "csv-totals"), BLOCK)
    rows = rows.select((F.col("first") + F.col("earlier")).alias("before"), F.posexplode("grid").alias("at", "cells"))
    return rows.select((F.col("before") + F.col("at")).cast("bigint").alias("row_idx"), "cells")
