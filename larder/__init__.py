"""Larder: daily bronze, silver and warehouse loads for a grocery shop, written for Apache Spark."""

__version__ = "0.1.0"
