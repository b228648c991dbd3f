"""Structured Streaming jobs over step events, log lines and rule reports.

Each job stores its checkpoint alongside its tables, and all writes are idempotent. A job
restarted with the same output directory therefore resumes where it stopped, and its result
does not depend on micro-batch boundaries. Each batch reads only the affected key ranges and
compacts the small commits left by earlier batches.
"""
