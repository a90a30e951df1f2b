"""Declared schemas, game log readers and Parquet warehouse tables."""
