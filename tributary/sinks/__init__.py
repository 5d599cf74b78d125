"""Outputs: files and archives, documents, time-series points and lines, relational tables."""
