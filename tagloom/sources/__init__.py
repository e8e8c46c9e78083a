"""Schemas, readers and writers for all datasets."""
