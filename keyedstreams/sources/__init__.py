"""Readers for message logs: landed tables, stream tables and remote streams."""
