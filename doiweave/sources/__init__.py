"""Readers for stored tables and for JSON, CSV, ZIP and HTML content."""
