"""Queries for schema drift and payload contents."""
