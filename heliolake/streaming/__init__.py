"""Structured Streaming jobs. Each stores its output, state and checkpoints in one target directory."""
