"""Readers for trip tables, monthly files and lookups."""
