"""Readers, writers and table maintenance jobs."""
