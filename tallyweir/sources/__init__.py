"""Readers and writers for folders, versioned tables, the catalog and scratch storage."""
