"""Factory telemetry analytics on PySpark: OEE, reliability, faults and streaming tables."""

__version__ = "0.3.0"
