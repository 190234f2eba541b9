"""Clickstream and ad-click analytics for an online shop, on Spark DataFrames and Structured Streaming."""
