"""Readers, writers and persistent state."""
