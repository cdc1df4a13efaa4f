"""Structured Streaming jobs: landing, quarantine, live state and windows."""
