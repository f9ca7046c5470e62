"""Structured Streaming versions of the counting reports."""
