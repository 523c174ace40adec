"""Structured Streaming jobs that keep tables current as extract files arrive."""
