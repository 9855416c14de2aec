"""Structured Streaming jobs over event tables (sale requests, scan reads)."""
