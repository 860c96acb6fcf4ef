"""Reusable DataFrame operators: joins, aggregates, windows and reshaping."""
