"""Readers and writers for external systems and file formats."""
