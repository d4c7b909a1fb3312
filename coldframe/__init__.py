"""Telemetry analytics for a fleet of greenhouses, on Apache Spark."""

__version__ = "0.1.0"
