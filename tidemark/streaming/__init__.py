"""Structured Streaming jobs: closed bars from ticks, per-key signal state and recompute-on-arrival sinks."""
