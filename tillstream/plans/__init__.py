"""Read-only reports over the warehouse. Each report takes a SparkSession and a data directory."""
