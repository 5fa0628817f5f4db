"""Incremental and Structured Streaming ingestion of receipt-log deliveries."""
