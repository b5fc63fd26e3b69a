"""Exceptions raised for invalid job input or configuration."""


class StaycastError(Exception):
    """Base class for all staycast errors."""


class OptionError(StaycastError, ValueError):
    """An option is out of range, or using a given path would destroy existing data."""


class MissingInputError(StaycastError, FileNotFoundError):
    """A required table, report or model does not exist."""


class SchemaError(StaycastError, ValueError):
    """A table or saved model is missing required fields or does not match the expected schema."""


class LeakageError(SchemaError):
    """A feature name suggests target leakage."""


class DataQualityError(StaycastError, ValueError):
    """The data violates a constraint that downstream steps depend on."""
