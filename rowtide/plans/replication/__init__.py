"""Queries for each topic replication mode."""
