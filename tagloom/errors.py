"""Exceptions that callers can handle."""


class TagloomError(Exception):
    """Base class for tagloom exceptions."""


class UnknownMetricError(TagloomError, ValueError):
    """A requested report metric does not exist."""


class NotATableError(TagloomError, ValueError):
    """A path contains something other than the expected table, such as raw JSON."""


class InputNotReadyError(TagloomError, RuntimeError):
    """A job's input is missing, or the upstream job has not finished writing it."""


class ParameterTooLargeError(TagloomError, ValueError):
    """A manually maintained input that is shipped with every task exceeds its size limit."""


class SharedDirNotConfiguredError(TagloomError, RuntimeError):
    """A cluster session has no shared directory configured for intermediate tables."""
