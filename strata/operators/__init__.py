"""Reusable DataFrame operators: enrichment, ranking, incremental loads, history, checks."""
