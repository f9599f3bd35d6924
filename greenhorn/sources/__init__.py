"""Readers for raw tables, and readers and writers for derived tables."""
