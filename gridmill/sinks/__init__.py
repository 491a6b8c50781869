"""Stored tables: creation, full refresh, partition replacement and reads."""
