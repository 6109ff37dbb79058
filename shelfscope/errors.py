"""Exceptions that abort a job with an actionable error message."""


class ShelfscopeError(Exception):
    """Base class for input and configuration errors that the user can fix."""


class MissingInputError(ShelfscopeError, FileNotFoundError):
    """An input table, export or model was not found at the configured path."""


class MissingColumnError(ShelfscopeError, ValueError):
    """An input is missing a required column."""


class NoExchangeRatesError(ShelfscopeError, ValueError):
    """No landed exchange-rate response is usable; conversion never falls back to guessed rates."""


class NoSharedFolderError(ShelfscopeError, RuntimeError):
    """No shared directory accessible to all executors is configured for the cluster."""


class OutputConflictError(ShelfscopeError, FileExistsError):
    """An output would overwrite files that were not written by a previous run."""


class ChangedInputError(ShelfscopeError, ValueError):
    """An input has changed in a way that requires rebuilding a stored table."""


class CorruptInputError(ShelfscopeError, ValueError):
    """An input file is corrupt and cannot be split into lines."""
