"""Structured Streaming jobs over appended market rows and landed report files."""
