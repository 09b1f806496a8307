"""Structured Streaming jobs: continuous ingestion and incremental table updates."""
