"""Quote-aware splitting of CSV text into records and cells with built-in regex functions.

Records end at CR, LF or CRLF outside quotes; cells split at commas outside quotes. A cell
that starts with a quote runs to its closing quote, and a doubled quote inside stands for one
quote, so quoted commas and line breaks are kept. Unquoted text keeps its spaces. Spark's CSV
reader cannot be used here: it skips blank lines (which count towards the preamble) and has
no record numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell inside a record: an optional quoted part, then unquoted text up to the next comma.
_QUOTED = r'"(?:[^"]++|"")*+"'
CELL_PATTERN = r"(?:" + _QUOTED + r")?+[^,]*+"
# One cell while scanning whole documents, where line breaks also end the cell.
_DOC_CELL = r"(?:" + _QUOTED + r")?+[^,\r\n]*+"
# One record: cells separated by commas, ended by a line break or the end of the text.
RECORD_PATTERN = r"(" + _DOC_CELL + r"(?:," + _DOC_CELL + r")*+)(?:\r\n|\r|\n|$)"
# A cell in quotes: the quoted part and whatever unquoted text follows the closing quote.
_QUOTED_CELL = r'(?s)^"((?:[^"]++|"")*+)"(.*+)$'


def split_records(text: Column) -> Column:
    """The records of a document, in order, as raw text.

    The scan always ends with one empty match at the end of the text; it is dropped, so no
    record follows a final line break and an empty document has no records.
    """
    matches = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.slice(matches, 1, F.greatest(F.size(matches) - 1, F.lit(0)))


def unquote_cell(cell: Column) -> Column:
    inner = F.regexp_extract(cell, _QUOTED_CELL, 1)
    tail = F.regexp_extract(cell, _QUOTED_CELL, 2)
    return F.when(cell.rlike(_QUOTED_CELL), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Cells of one record; an empty record is one cell ``''``."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit("," + "(" + CELL_PATTERN + ")"), 1)
    # Most records have no quote, so every comma ends a cell.
    return F.when(F.contains(record, F.lit('"')), F.transform(raw, unquote_cell)).otherwise(F.split(record, ",", -1))


def csv_records(text: Column) -> Column:
    """``array<array<string>>``: every record of a document split into cells."""
    return F.transform(split_records(text), split_cells)
