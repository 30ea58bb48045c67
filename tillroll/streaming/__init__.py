"""Structured Streaming loads of landed sales files."""
