"""Streaming maintenance of the panel table."""
