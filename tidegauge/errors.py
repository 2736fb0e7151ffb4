"""Exceptions for user-correctable errors."""


class InputError(ValueError):
    """Raised when a job's input files, columns or options are invalid."""
