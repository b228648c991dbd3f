"""Redact tokens and passwords from outputs and detect leaked secrets."""
