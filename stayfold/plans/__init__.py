"""Resumable multi-step pipelines that maintain persisted tables."""
