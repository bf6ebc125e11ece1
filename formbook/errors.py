"""Exceptions raised by formbook jobs."""


class FormbookError(Exception):
    """Base class for errors that the library raises explicitly."""


class NoSeasonsError(FormbookError, RuntimeError):
    """None of the requested seasons could be loaded."""


class MissingInputError(FormbookError, FileNotFoundError):
    """A required raw table is missing."""


class MissingOutputError(FormbookError, FileNotFoundError):
    """A table or model expected from an upstream job is missing or incomplete."""


class TrainingError(FormbookError, ValueError):
    """A model cannot be fitted from the available training data."""


class OutOfOrderError(FormbookError, ValueError):
    """A week cannot be appended because later weeks are already stored."""
