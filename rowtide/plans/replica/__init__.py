"""Queries for writing, maintaining and reading a stored replica."""
