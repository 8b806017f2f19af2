"""Readers and writers: text formats, landed-line ingest and versioned tables."""
