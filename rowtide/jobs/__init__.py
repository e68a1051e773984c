"""Batch jobs. Each takes its inputs and output locations as arguments.

Writes to replicas, quarantines and other incremental tables are safe to rerun with the same input. Report and
result directories must not already exist, since nothing is overwritten.
"""
