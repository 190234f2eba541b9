"""Tests for the shoptrail package."""
