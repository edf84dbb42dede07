"""Structured Streaming jobs over the event topic. Each resumes from its checkpoint."""
