"""Spark jobs for the logs and message streams of factory cutting machines."""

__version__ = "0.1.0"
