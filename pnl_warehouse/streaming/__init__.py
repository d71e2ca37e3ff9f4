"""Structured Streaming jobs that keep the warehouse's running figures current as files arrive."""
