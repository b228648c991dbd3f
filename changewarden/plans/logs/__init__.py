"""Parse and analyze live run logs, which mix structured records with raw build output."""
