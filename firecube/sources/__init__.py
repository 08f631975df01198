"""Readers, writers and job specs."""
