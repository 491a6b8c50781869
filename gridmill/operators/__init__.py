"""DataFrame -> DataFrame operators of the ingest, composable with ``DataFrame.transform``."""
