"""Structured Streaming queries over arriving payment lines and deliveries."""
