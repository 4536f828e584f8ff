"""Queries that run the streaming jobs until all available landed data is processed."""
