"""Structured Streaming entry points. On restart, each resumes from the checkpoint in its output directory."""
