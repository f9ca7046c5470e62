"""Relational building blocks written with DataFrame calls."""
