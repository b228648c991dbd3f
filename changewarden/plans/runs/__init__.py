"""Settings, steps, verdicts, durations and trends for validation runs."""
