"""Queries on user accounts."""
