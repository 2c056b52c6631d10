"""Declared schemas and readers for stored tables, files, documents and databases."""
