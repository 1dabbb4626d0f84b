"""Structured Streaming loads: landing objects processed as they arrive, resumable after a stop."""
