"""Queries that replay a stored log through a streaming job and return its final tables."""
