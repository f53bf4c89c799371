"""Reusable column expressions for the course tables."""
