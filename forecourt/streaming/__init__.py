"""Structured Streaming jobs that handle late, duplicate and out-of-order feed messages.

Messages are accepted however late they arrive, so these jobs use no watermark. Their state grows
with the feed, so it is persisted in tables rather than held in executor memory.
"""
