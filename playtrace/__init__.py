"""Telemetry analytics for an online team game, built on Apache Spark."""

__version__ = "0.1.0"
