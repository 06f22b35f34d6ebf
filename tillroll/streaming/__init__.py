"""Structured Streaming jobs that incrementally update tables as invoice line files arrive."""
