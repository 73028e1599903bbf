"""Train, compare and apply failure prediction models."""
