"""Queries that fit and apply demand models."""
