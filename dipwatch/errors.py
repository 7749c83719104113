"""Exceptions that abort a job. Invalid input for a single entity is reported rather than raised."""


class DipwatchError(Exception):
    """Base class for all errors raised by this package."""


class MissingInputError(DipwatchError, FileNotFoundError):
    """A required table, snapshot or model bundle does not exist."""


class SchemaMismatchError(DipwatchError, ValueError):
    """A landed table is missing a declared column or has a different type for it."""


class MissingFeatureError(DipwatchError, ValueError):
    """A feature required by the model is missing from the table being scored."""


class NotEnoughDataError(DipwatchError, ValueError):
    """There is not enough data to fit the requested model."""


class RejectedRecordError(DipwatchError, ValueError):
    """A file contains malformed data and the job is running in strict mode."""


class UnsupportedLocationError(DipwatchError, ValueError):
    """A directory is on a file system where tasks cannot open files directly by path."""
