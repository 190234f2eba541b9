"""Batch jobs: each reads the shop's tables and maintains one or more output tables."""
