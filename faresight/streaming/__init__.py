"""Structured Streaming versions of the cohort and metric jobs."""
