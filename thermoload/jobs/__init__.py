"""Batch jobs that read from the landing zone and maintain stored tables."""
