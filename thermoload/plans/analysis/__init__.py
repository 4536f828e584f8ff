"""Analytical queries on weather and demand in the ten markets."""
