"""Application event ingestion: publishing, decoding, staging, archiving and monitoring."""
