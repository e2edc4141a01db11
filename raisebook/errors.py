"""Exceptions raised by Raisebook jobs."""


class RaisebookError(Exception):
    """Base class for all Raisebook exceptions."""


class MissingInputError(RaisebookError):
    """An input table is missing or partially written, or a required column is missing."""


class StageError(RaisebookError):
    """A pipeline stage failed; downstream stages were not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


class StatementError(RaisebookError):
    """A saved SQL statement failed."""

    def __init__(self, name: str, cause: Exception):
        super().__init__(f"statement '{name}' failed: {cause}")
        self.name = name


class RuleError(RaisebookError):
    """A user-defined data quality rule cannot be applied."""

    def __init__(self, name: str, reason: str | Exception):
        super().__init__(f"rule '{name}' cannot be used: {reason}")
        self.name = name
