"""Structured Streaming jobs over the statement log and the grade change feed."""
