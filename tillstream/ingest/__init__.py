"""Ingest raw messages into the warehouse, archive and quarantine."""
