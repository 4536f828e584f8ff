"""Queries that run the batch jobs end to end on a landing folder."""
