"""Models trained on historical documents, with training and inference on Spark."""
