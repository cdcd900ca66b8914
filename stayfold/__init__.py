"""Spark jobs for a lodging marketplace's warehouse, metrics, features and models."""

__version__ = "0.1.0"
