"""Declared schemas, table loading, CSV ingest and the typed orders load."""
