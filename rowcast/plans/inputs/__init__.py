"""Input validation and ingestion jobs that run before model training."""
