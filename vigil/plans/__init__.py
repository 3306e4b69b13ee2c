"""Multi-step jobs: scan ingestion, the store, exports and investigations."""
