"""Structured Streaming jobs over stream tables and landed logs."""
