"""Streaming versions of the dashboard aggregates."""
