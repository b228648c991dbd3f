"""Tests for the changewarden library."""
