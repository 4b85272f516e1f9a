"""Structured Streaming jobs: purchase ingestion, running monthly spend and word counts."""
