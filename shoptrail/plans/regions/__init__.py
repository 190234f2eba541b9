"""Queries on products by area."""
