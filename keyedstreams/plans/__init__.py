"""Command-style jobs that chain the operators end to end."""
