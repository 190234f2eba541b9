"""Queries that process all requested report tasks in a single job."""
