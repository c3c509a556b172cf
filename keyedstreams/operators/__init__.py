"""DataFrame-to-DataFrame operators over message logs, wire entries and commits."""
