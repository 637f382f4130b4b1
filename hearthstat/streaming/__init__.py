"""Fieldwork monitoring with Structured Streaming."""
