"""Readers and writers: input tables, saved datasets, models and merged tables."""
