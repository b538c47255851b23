"""Models trained on point-in-time training rows (Spark ML)."""
