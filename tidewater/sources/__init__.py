"""Readers for stored tables, files and line streams."""
