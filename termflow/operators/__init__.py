"""Reusable DataFrame operators: keyed aggregates, joins, ordering, windows, user functions."""
