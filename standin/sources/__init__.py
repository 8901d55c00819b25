"""Input readers, file ingestion and result storage."""
