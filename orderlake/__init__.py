"""Spark pipelines that load raw order files into a single clean table and report on it."""

__version__ = "0.1.0"
