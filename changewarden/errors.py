"""Custom exceptions raised by the library."""


class UsageError(ValueError):
    """Raised when a job receives invalid input, such as a missing table or an invalid rule."""
