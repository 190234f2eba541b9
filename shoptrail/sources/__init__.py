"""Readers for the shop's tables and streams, and parsers that convert raw text to typed rows."""
