"""Structured Streaming jobs. Each resumes from its output directory without losing or duplicating rows."""
