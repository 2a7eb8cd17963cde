"""Readers and writers for input tables, CSV exports, databases, commit folders and the price store."""
