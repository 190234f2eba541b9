"""Queries on products, searches and orders."""
