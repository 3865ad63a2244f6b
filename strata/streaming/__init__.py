"""Structured Streaming maintenance of the clickstream, order and payment tables."""
