"""Queries on categories: counts, rankings, funnels and frequent itemsets."""
