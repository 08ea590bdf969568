"""Incremental jobs: Structured Streaming consumers and a batch-wise incremental load."""
