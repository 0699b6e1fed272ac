"""Structured Streaming jobs. Each keeps its tables and checkpoint in one folder and resumes from there."""
