"""Structured Streaming: file and rate sources, sinks with checkpoints, and
scoring of streams with models fitted on batch tables."""
