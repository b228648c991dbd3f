"""Models trained on historical runs: change risk, change duration and failure root causes."""
