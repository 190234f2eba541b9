"""Batch queries on the ad log and its derived tables."""
