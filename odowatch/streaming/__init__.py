"""Structured Streaming jobs that update reports, feeds and alerts as logs arrive."""
