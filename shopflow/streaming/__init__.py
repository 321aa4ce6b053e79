"""Structured Streaming jobs: ingest and live metrics over the event topic."""
