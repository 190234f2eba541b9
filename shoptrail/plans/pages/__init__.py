"""Queries on page navigation."""
