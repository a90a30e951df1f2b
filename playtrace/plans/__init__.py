"""Batch jobs that load, build, refresh, validate and archive the warehouse."""
