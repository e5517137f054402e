"""Readers and writers for input tables, wire formats and stored tables."""
