"""Readers for tables, delimited files, JSON responses and text folders, and writers for results."""
