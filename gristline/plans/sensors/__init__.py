"""Motion sensor data: ingestion, features and activity windows."""
