"""Training, persistence and inference for machine state models."""
