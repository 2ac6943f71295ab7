"""Streaming tables fed by newly arriving files."""
