"""Incremental processing that updates stored tables as batches arrive, without a full rebuild."""
