"""Ingestion, quality gates, metrics and scoring for reports from the external rule engine."""
