"""Readers and writers for input tables, delivered files, stores and logs."""
