"""Incremental jobs on Structured Streaming: micro-batches upserted into snapshot tables."""
