"""Structured Streaming jobs: continuous counting, the relay and continuous loaders."""
