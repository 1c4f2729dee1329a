"""Errors that callers are expected to handle."""


class VicinageError(Exception):
    """Base class for all errors in this module."""


class UnknownCollectionError(VicinageError):
    """The requested collection does not exist in the store."""


class NotAVectorStoreError(VicinageError):
    """A database with the store's name exists but is not a vector store."""


class ConstraintError(VicinageError):
    """A write would violate a collection's key, length or vector constraints."""


class ModelMismatchError(VicinageError):
    """An operation would mix or compare vectors from different models."""


class ServiceError(VicinageError):
    """The embedding service failed or returned an invalid response."""


class CorruptDumpError(VicinageError):
    """A dump's files do not match its manifest."""


class ConvergenceError(VicinageError):
    """An iterative job did not converge within the maximum number of iterations."""
