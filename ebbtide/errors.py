"""Exceptions raised to fail fast when continuing would produce incorrect results."""


class EbbtideError(Exception):
    """Base class for all data and environment errors raised by the library."""


class MissingDayError(EbbtideError):
    """A required daily partition is missing or incomplete."""


class SchemaError(EbbtideError):
    """A required input column is missing or has an incompatible type."""


class UntrainableError(EbbtideError):
    """A valid model cannot be fitted to the training data."""


class SingleClassError(UntrainableError):
    """The training data does not contain both churned and retained users."""


class ConcurrentWriteError(EbbtideError):
    """Another job modified a table after this job read it."""
