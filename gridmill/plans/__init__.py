"""Plans that combine operators into the ingest's per-run results and final table states."""
