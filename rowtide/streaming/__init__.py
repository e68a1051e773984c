"""Structured Streaming jobs.

These jobs use no watermarks, because changes can arrive weeks late and must still be processed. Each job writes
incrementally and can be stopped at any time and restarted from its checkpoint without losing or duplicating results.
"""
