"""Strongroom: stage JSON events from a topic and load them into a Data Vault with Spark."""

__version__ = "0.1.0"
