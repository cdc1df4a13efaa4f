"""Readers for topic exports, live topics, snapshots and declared columns."""
