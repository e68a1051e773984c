"""Streaming queries that maintain tables derived from the topic."""
