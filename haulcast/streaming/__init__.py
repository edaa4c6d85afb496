"""Structured Streaming jobs for ingestion, labelling and scoring."""
