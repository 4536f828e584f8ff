"""Declared schemas and readers for the landing zone inputs."""
