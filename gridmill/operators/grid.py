"""Grid operators: sheet dispatch, header handling and positional binding.

A grid is ``array<array<string>>``, one inner array per sheet row or CSV record, kept inside
the row of its file. File-level checks (width, data rows, blank rows, repeats) are array
expressions on that row, so they need no shuffle; ``explode_grid`` turns a grid into one row
per grid row where a job needs row keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.config import DEFAULT_CONFIG, IngestConfig

#: Stands between the cells of a row that is compared as text.
CELL_SEPARATOR = "\x1f"


def is_blank(cells: Column) -> Column:
    """True when every cell is missing: NULL or exactly ``''`` (spaces are data).

    ``array_join`` skips NULL elements, so the joined text is empty exactly when no cell
    holds any text; this needs no per-cell lambda.
    """
    return F.array_join(cells, "") == ""


def blanks_filled(cells: Column) -> Column:
    """Missing cells stored as ``''``; rows without NULL cells pass through unchanged."""
    # Searching an array gives NULL if it holds one. A row that has the text is filled as well, which changes nothing.
    has_null = F.coalesce(F.array_contains(cells, F.lit(CELL_SEPARATOR)), F.lit(True))
    return F.when(has_null, F.transform(cells, lambda c: F.coalesce(c, F.lit("")))).otherwise(cells)


def pad_to(row: Column, width: int) -> Column:
    """The first ``width`` cells of a row, short rows padded with ``''``."""
    missing = F.greatest(F.lit(width) - F.size(row), F.lit(0))
    bound = F.slice(F.concat(row, F.array_repeat(F.lit(""), missing)), 1, width)
    return F.when(F.size(row) == width, row).otherwise(bound)


def data_rows(grid: Column, header_idx: Column | int) -> Column:
    """Rows after the header row (zero-based ``header_idx``)."""
    start = (header_idx if isinstance(header_idx, Column) else F.lit(header_idx)) + 2
    return F.slice(grid, start.cast("int"), F.greatest(F.size(grid), F.lit(1)))


def clean_rows(rows: Column, width: int) -> Column:
    """Bind each row to ``width`` cells, drop rows whose cells are all missing, fill ``''``.

    Work per row uses built-in array functions; only rows holding NULL cells run a per-cell
    lambda.
    """
    # In two steps, so that each row is bound once however often the second step reads it.
    bound = F.transform(F.transform(rows, lambda r: pad_to(r, width)), blanks_filled)
    return F.filter(bound, lambda r: ~is_blank(r))


def distinct_rows(rows: Column, width: int) -> Column:
    """Rows of ``width`` cells without NULL, each once, first occurrence first.

    Spark compares arrays in pairs, which takes very long for a sheet of thousands of rows, but finds equal
    texts by hash. So rows are compared as joined text, and as arrays only where a cell holds the separator.
    """
    joined = F.transform(rows, lambda r: F.array_join(r, CELL_SEPARATOR))

    def from_cells(found: Column) -> Column:
        return F.when(F.exists(found, lambda c: F.size(c) != width), F.array_distinct(rows)).otherwise(found)

    def from_texts(texts: Column) -> Column:
        cells = F.transform(texts, lambda t: F.split(t, CELL_SEPARATOR, -1))
        return F.when(F.size(texts) == F.size(rows), rows).otherwise(F.get(F.transform(F.array(cells), from_cells), 0))

    return F.get(F.transform(F.array(F.array_distinct(joined)), from_texts), 0)


def explode_grid(df: DataFrame, grid: str = "grid", keep: list[str] | None = None) -> DataFrame:
    """One row per grid row: the kept columns, ``row_idx`` (zero-based, header included), cells."""
    keep = keep if keep is not None else [c for c in df.columns if c != grid]
    return df.select(*keep, F.posexplode(grid).alias("row_idx", "cells")).withColumn(
        "row_idx", F.col("row_idx").cast("bigint")
    )


def dispatch_targets(sheet_names: Column, cfg: IngestConfig = DEFAULT_CONFIG) -> Column:
    """For a listing's sheet names in workbook order, the sheets that feed each lookup table.

    ``PricingDays`` and ``SycodeToExclude`` match exactly (the later one when listed twice);
    every other sheet is a trader-mapping candidate and the one listed last wins. Returns an
    array of struct(target, sheet_pos, sheet_name) for the targets that have a sheet.
    """
    n = F.size(sheet_names)

    def last_named(name: str) -> Column:
        return F.when(F.array_contains(sheet_names, name), n - F.array_position(F.reverse(sheet_names), name))

    positions = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    candidates = F.filter(
        positions,
        lambda i: (i < n) & ~F.get(sheet_names, i).isin(cfg.pricing_days_sheet, cfg.exclusions_sheet),
    )
    trader_pos = F.array_max(candidates)
    picks = F.array(
        F.struct(F.lit("pricing_days").alias("target"), last_named(cfg.pricing_days_sheet).cast("int").alias("sheet_pos")),
        F.struct(F.lit("exclusions").alias("target"), last_named(cfg.exclusions_sheet).cast("int").alias("sheet_pos")),
        F.struct(F.lit("traders").alias("target"), trader_pos.cast("int").alias("sheet_pos")),
    )
    chosen = F.filter(picks, lambda p: p["sheet_pos"].isNotNull())
    return F.transform(
        chosen,
        lambda p: F.struct(p["target"].alias("target"), p["sheet_pos"].alias("sheet_pos"), F.get(sheet_names, p["sheet_pos"]).alias("sheet_name")),
    )


def strip_spaces(name: Column) -> Column:
    """Header name with every U+0020 removed; tabs, non-breaking spaces and case are kept."""
    return F.replace(name, F.lit(" "), F.lit(""))


def header_record(header: Column, cells: Column) -> Column:
    """Map from each header cell to the data cell in the same position; later duplicates win."""
    n = F.size(header)
    keys = F.filter(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: (i < n)
        & F.get(header, i).isNotNull()
        & ~F.coalesce(F.array_contains(F.slice(header, i + 2, F.greatest(n, F.lit(1))), F.get(header, i)), F.lit(False)),
    )
    return F.map_from_arrays(F.transform(keys, lambda i: F.get(header, i)), F.transform(keys, lambda i: F.get(cells, i)))
