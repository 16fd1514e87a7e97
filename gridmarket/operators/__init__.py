"""Reusable DataFrame operators: filters, version choice, joins, runs, windows, quantiles."""
