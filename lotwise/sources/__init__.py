"""Scans, file ingests and exports."""
