"""Queries that merge late-arriving and corrected data and report the impact."""
