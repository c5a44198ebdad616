"""Ingest and reconcile pipelines over stored, append-only state tables."""
