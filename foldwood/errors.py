"""Exceptions raised for invalid or insufficient input."""


class UnusableInputError(ValueError):
    """Raised when a job cannot run on the given input."""


class EmptyTrainingSetError(UnusableInputError):
    """Raised when no valid training rows remain."""

    def __init__(
        self, message: str = "the training set is empty: no complete, labelled row"
    ):
        super().__init__(message)


class TooFewRowsError(UnusableInputError):
    """Raised when there are fewer rows than cross-validation chunks."""
