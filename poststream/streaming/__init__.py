"""Structured Streaming jobs that run the pipeline continuously over landed files."""
