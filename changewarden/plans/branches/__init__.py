"""Commit graph analysis: distances to long-lived branches and base branch detection."""
