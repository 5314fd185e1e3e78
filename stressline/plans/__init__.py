"""Composed jobs: the monitor run, curated refresh, reports and restatements."""
