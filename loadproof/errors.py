"""Exceptions for problems that the user can fix."""


class LoadproofError(Exception):
    """Base class for all loadproof errors."""


class StagingError(LoadproofError):
    """A staging table is missing or does not match its declared schema."""


class RuleError(LoadproofError):
    """A rule or waiver is malformed or references something that does not exist."""


class StorageError(LoadproofError):
    """A storage location is unusable or does not contain a complete result."""
