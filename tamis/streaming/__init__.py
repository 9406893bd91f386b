"""Structured Streaming jobs over delivery files: validation, running monthly trend, spelling counts."""
