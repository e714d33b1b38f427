"""Structured Streaming jobs that update tables as new crime files arrive."""
