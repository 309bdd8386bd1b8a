"""Exceptions raised to fail a job rather than produce a misleading result."""


class SchemaError(ValueError):
    """A required column is missing or duplicated."""


class FeedError(ValueError):
    """Strict decoding encountered an unreadable page or a malformed candle."""


class InsufficientDataError(ValueError):
    """No usable data is available for training, validation or forecasting."""
