"""Exceptions that callers can handle separately from Spark errors."""


class VerificationError(RuntimeError):
    """Written data failed validation and was not published. The previous output is unchanged."""


class ConcurrentWriteError(RuntimeError):
    """Another run published to the same store first. Retry the job against the latest snapshot."""
