"""Queries that ingest, clean and validate the raw tables."""
