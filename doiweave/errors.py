"""Exceptions that abort a job."""


class DoiweaveError(Exception):
    """Base class for exceptions raised explicitly by this package."""


class BadInputError(DoiweaveError):
    """A strict run encountered invalid input that a lenient run would have quarantined."""


class MissingInputError(DoiweaveError):
    """A path pattern matched no files."""


class IncompleteTableError(DoiweaveError):
    """A stage tried to read a table whose write never completed."""


class WriteConflictError(DoiweaveError):
    """A write would replace what a store has already committed."""


class ConfigurationError(DoiweaveError):
    """The session configuration or the job's directories are invalid for this job."""
