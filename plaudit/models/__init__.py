"""Models trained on review data with Spark."""
