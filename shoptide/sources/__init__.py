"""Data sources and sinks: feeds, raw logs, versioned tables and scratch storage."""
