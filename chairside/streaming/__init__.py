"""Structured Streaming jobs that keep change-driven results current."""
