"""Validate a load incrementally as data arrives, using Structured Streaming."""
