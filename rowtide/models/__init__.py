"""Models trained on the change feed. Training runs in Spark, and the fitted models are small and persisted."""
