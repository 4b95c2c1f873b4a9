"""CSV ingestion and export, and merging of deliveries into stored tables."""
