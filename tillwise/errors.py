"""Exceptions for expected job failures."""


class TillwiseError(Exception):
    """Base class for all errors raised by this library."""


class DataQualityError(TillwiseError):
    """The data violates a constraint that downstream steps depend on."""


class MissingColumnsError(TillwiseError):
    """An input is missing required columns."""

    def __init__(self, columns: list[str]):
        super().__init__(f"Missing required columns: {', '.join(columns)}")
        self.columns = columns


class MissingModelError(TillwiseError):
    """The requested model or model version has not been published."""


class StorageError(TillwiseError):
    """A required directory is not configured, is empty or was modified by a concurrent writer."""
