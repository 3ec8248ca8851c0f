"""Structured Streaming versions of the jobs: file-stream sources, named
queries with stable checkpoints, stateful operators and replay helpers."""
