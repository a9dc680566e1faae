"""Readers and writers for staging tables with declared schemas, CSV files and shared storage."""
