"""Queries on market territories and local utility service areas."""
