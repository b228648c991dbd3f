"""Text-based linting of pending scripts against the house rules."""
