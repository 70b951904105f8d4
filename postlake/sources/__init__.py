"""Readers: JSON and CSV scans, partition scans, catalog tables and file listings."""
