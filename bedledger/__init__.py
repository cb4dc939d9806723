"""Hospital bed capacity and quality analytics on Apache Spark."""

__version__ = "0.1.0"
