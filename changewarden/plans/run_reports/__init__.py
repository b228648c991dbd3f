"""Render, publish and ingest run reports."""
