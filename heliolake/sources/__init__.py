"""Data sources and sinks: input tables, topic logs, the registry and output tables."""
