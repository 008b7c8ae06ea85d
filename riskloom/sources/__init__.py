"""Readers, writers and wire formats."""
