"""Structured Streaming jobs: decoding and landing the order stream, keyed
upserts and mart refreshes per micro-batch, and change detection over API
polls with per-feed state kept in the checkpoint."""
