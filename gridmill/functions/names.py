"""Column expressions derived from file names and item ids.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmill.config import DEFAULT_CONFIG, IngestConfig


def capitalize_first(text: Column) -> Column:
    """First character upper-cased, every later character lower-cased.

    Unlike ``initcap``, later words stay lower case: ``month END`` gives ``Month end``.
    """
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 2147483647)))


def raw_type_between(name: Column, marker: str, extension: str) -> Column:
    """Text after the first ``marker``, cut at the next ``marker``, then at the first ``extension``.

    Delimiters are literal text (``split_part`` does not use regular expressions). A name
    without the marker gives ``''``.
    """
    after = F.split_part(name, F.lit(marker), F.lit(2))
    return F.split_part(after, F.lit(extension), F.lit(1))


def workbook_raw_type(name: Column, cfg: IngestConfig = DEFAULT_CONFIG) -> Column:
    return raw_type_between(name, cfg.workbook_type_marker, cfg.workbook_extension)


def csv_raw_type(name: Column, cfg: IngestConfig = DEFAULT_CONFIG) -> Column:
    return raw_type_between(name, cfg.csv_type_marker, cfg.csv_extension)


def type_for_route(name: Column, route: Column, cfg: IngestConfig = DEFAULT_CONFIG) -> Column:
    """The ``Type`` of a workbook- or csv-route file; NULL when the name yields none."""
    raw = (
        F.when(route == "workbook", workbook_raw_type(name, cfg))
        .when(route == "csv", csv_raw_type(name, cfg))
    )
    return F.when(raw != "", capitalize_first(raw))


def request_location(template: str, item_id: Column, cfg: IngestConfig = DEFAULT_CONFIG, sheet: str | None = None) -> Column:
    """Document-service address for an item, with the item id inserted verbatim."""
    head, _, tail = template.format(base=cfg.service_base, item="\0", sheet=sheet or "").partition("\0")
    return F.concat(F.lit(head), item_id, F.lit(tail))
