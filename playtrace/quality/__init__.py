"""Data quality rules, per-table rule suites and cross-table checks."""
