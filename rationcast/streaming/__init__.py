"""Structured Streaming jobs that keep stored tables up to date and handle out-of-order data."""
