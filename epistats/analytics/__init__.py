"""Trends, comparisons and summaries for dashboards and analysts."""
