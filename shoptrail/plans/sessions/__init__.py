"""Queries on sessions: summaries, distributions, samples and the session job."""
