"""Structured Streaming jobs: the merged bar history and landing health kept current."""
