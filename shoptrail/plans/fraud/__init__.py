"""Batch queries on click fraud."""
