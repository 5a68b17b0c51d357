"""Structured Streaming jobs: continuous bronze ingestion and silver cleaning of arriving extracts.

Both keep their progress in a checkpoint location, so a stopped job resumes where it left off,
without skipping or repeating a file.
"""
