"""Streaming jobs. Late data is never dropped, so their output converges to that of the batch jobs."""
