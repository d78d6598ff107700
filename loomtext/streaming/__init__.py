"""Structured Streaming versions of the annotation and report jobs."""
