"""Health and load metrics for the topic and its consumers."""
