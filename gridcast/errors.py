"""Errors raised by integrity checks."""


class ContractError(ValueError):
    """A table breaks its contract: a missing column, a repeated key, an orphan or a bad value."""
