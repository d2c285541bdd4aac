"""Shared streaming utilities: query execution, window finalization, row ordering and log replay."""
