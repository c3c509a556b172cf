"""Keyed message streams on Spark DataFrames and Structured Streaming."""
