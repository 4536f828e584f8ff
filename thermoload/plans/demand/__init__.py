"""Demand-only queries covering all regions."""
