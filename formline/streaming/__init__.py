"""Keeping the match and feature tables current as the feed grows: bounded
incremental runs with committed checkpoints, and Structured Streaming jobs."""
