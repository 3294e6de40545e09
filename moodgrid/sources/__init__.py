"""Readers and writers of input tables, saved responses and stored tables."""
