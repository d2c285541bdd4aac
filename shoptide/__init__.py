"""Event-time analytics for online shops, on Spark batch tables and streams."""

__version__ = "0.1.0"
