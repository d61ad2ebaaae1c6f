"""Structured Streaming versions of the jobs. They produce the same rows as their batch counterparts."""
