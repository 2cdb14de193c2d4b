"""Readers and writers for landed data and stored tables."""
