"""Readers and writers: broker records, seed CSV folders, capture, lake tables."""
