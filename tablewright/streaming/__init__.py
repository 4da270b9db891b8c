"""Structured Streaming jobs with checkpointed state that survive stop and restart."""
