"""Structured Streaming jobs: live reports and the question-answering loop."""
