"""Streaming checks that monitor the land tables during ingestion."""
