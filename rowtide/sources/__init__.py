"""Data sources and sinks: feeds, input tables, stored tables and replicas."""
