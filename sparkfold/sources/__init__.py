"""Readers for the raw exports and writers for report outputs."""
