"""Readers of landed inputs: run requests, document-service responses and stored tables."""
