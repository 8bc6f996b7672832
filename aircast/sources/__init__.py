"""Readers of landed tables and writers of the job's own tables."""
