"""Restartable multi-step pipelines that load feed archives into stored tables."""
