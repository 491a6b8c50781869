"""Layout of the pricing ingest: table names, column lists, routing and sheet rules."""

from __future__ import annotations

from dataclasses import dataclass

# The nine price columns, bound by position, in stored order.
PRICE_COLUMNS = (
    "GenevaSycode",
    "CUSIP",
    "ISIN",
    "IDC",
    "PD",
    "AvgBrokerPX",
    "AGMark",
    "Action",
    "Reason",
)

# Stored price table: the nine price columns, then the partition column and the as-of date.
STORED_PRICE_COLUMNS = PRICE_COLUMNS + ("Type", "DateAsOf")

# Lookup tables fed by the lookup workbook, with their columns in order.
LOOKUP_COLUMNS = {
    "pricing_days": ("MEDate", "Day1", "Day2"),
    "exclusions": ("GenevaSycode", "Reason"),
    "traders": ("Sycode", "Trader"),
}

# Validation reasons, as reported per run.
REASONS = (
    "bad_json",
    "bad_entry",
    "bad_type",
    "missing_response",
    "error_response",
    "missing_sheet",
    "bad_width",
    "no_data",
    "bad_utf8",
    "no_as_of",
)


@dataclass(frozen=True)
class IngestConfig:
    """Everything that describes one ingest layout; defaults are the pricing desks' layout."""

    # File routing: name prefixes are tested in order and are case-sensitive.
    lookup_prefix: str = "lookup"
    workbook_prefix: str = "RMBS"
    # Type derivation from file names: text after the marker, cut at the extension.
    workbook_type_marker: str = "- "
    workbook_extension: str = ".xlsx"
    csv_type_marker: str = "Price"
    csv_extension: str = ".csv"
    # The sheet every price workbook is read from.
    price_sheet: str = "Pricing"
    # Lookup sheets matched exactly; any other sheet is a trader-mapping candidate.
    pricing_days_sheet: str = "PricingDays"
    exclusions_sheet: str = "SycodeToExclude"
    # CSV documents open with this many preamble records, followed by the header record.
    csv_preamble: int = 3
    price_width: int = len(PRICE_COLUMNS)
    # Document-service addresses of the responses a run needs.
    service_base: str = "https://docs.example.test/v1.0/drive"
    listing_template: str = "{base}/items/{item}/workbook/worksheets/"
    range_template: str = "{base}/items/{item}/workbook/worksheets/{sheet}/usedRange"
    item_template: str = "{base}/items/{item}"
    download_field: str = "@microsoft.graph.downloadUrl"
    # Storage format of the stored tables.
    table_format: str = "parquet"


DEFAULT_CONFIG = IngestConfig()
