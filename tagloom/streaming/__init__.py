"""Structured Streaming jobs that keep stored tables up to date.

Each ``start`` function takes input streams and a directory, and returns the running query. When
restarted with the same directory, it resumes where it stopped without losing or duplicating rows.
"""
