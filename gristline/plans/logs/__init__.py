"""Training and drift logs: parsing, routing, metric extraction and hourly health."""
