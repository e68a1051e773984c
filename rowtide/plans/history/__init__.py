"""Queries over the change log's history: versions, updates and transactions."""
