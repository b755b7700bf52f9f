"""Incremental processing of transactions that arrive as a stream or in batch deliveries."""
