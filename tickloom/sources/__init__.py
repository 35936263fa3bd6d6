"""Readers and writers for external data: archives, trade files and bar files."""
