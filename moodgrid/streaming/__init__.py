"""Structured Streaming versions of the raw aggregate, post de-duplication
and price candles."""
