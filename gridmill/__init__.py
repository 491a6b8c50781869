"""gridmill: turn landed spreadsheet ranges and CSV price reports into clean, partitioned tables.

Desks submit runs; each run names files in a document store (a JSON manifest of
``file name->item id`` entries). A landing step stores every document-service response.
gridmill routes each file by name, reads worksheet grids and CSV documents, binds cells by
position, drops blank and repeated rows, tags rows with a ``Type`` and an as-of date, and
refreshes the stored tables: three lookup tables in full and the price table one ``Type``
partition at a time.

Everything is a Spark DataFrame plan; see ``gridmill.jobs`` for the runnable jobs.
"""

from gridmill.config import IngestConfig, DEFAULT_CONFIG

__all__ = ["IngestConfig", "DEFAULT_CONFIG"]
