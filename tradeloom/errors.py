"""Exceptions raised for expected job failures."""


class WarehouseError(Exception):
    """Base class for all errors in this package."""


class MissingTableError(WarehouseError):
    """A required input or warehouse table does not exist."""


class MissingColumnError(WarehouseError):
    """A table is missing a required column."""


class VerificationError(WarehouseError):
    """A job's output does not reconcile with its input."""


class EmptyStreamError(WarehouseError):
    """A fully consumed topic contained no records."""


class RejectedStatementError(WarehouseError):
    """The submitted SQL is not a single read-only query."""
