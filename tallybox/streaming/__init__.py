"""Streaming jobs that incrementally update stored results as rows or files arrive."""
