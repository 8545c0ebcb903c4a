"""Structured Streaming jobs: cleaning landing files and keeping incremental reports current."""
