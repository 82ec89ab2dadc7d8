"""Readers and writers for the stored text layouts and tables."""
