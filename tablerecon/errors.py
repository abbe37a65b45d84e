"""Exceptions that callers can catch and handle."""


class ReconError(Exception):
    """Base class for all errors explicitly raised by this package."""


class SchemaMismatch(ReconError, ValueError):
    """A table or column is missing, or two column types cannot be compared losslessly."""


class InvalidKey(ReconError, ValueError):
    """A table has no primary key, or contains null or duplicate key values."""


class InvalidScript(ReconError, ValueError):
    """A sync script is incomplete or contains a statement that cannot be executed."""


class LocationError(ReconError):
    """A directory or database cannot be reached, read or written."""


class StatementFailed(ReconError):
    """A SQL database rejected a statement."""


class VerificationFailed(ReconError):
    """A table does not contain the rows that a sync expected."""
