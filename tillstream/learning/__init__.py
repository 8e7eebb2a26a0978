"""Models trained on warehouse data with Spark ML and scored as plain SQL expressions."""
