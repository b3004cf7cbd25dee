"""Models trained on the full dataset using window features and Spark's distributed estimators."""
