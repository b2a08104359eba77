"""Custom exceptions raised by the library."""


class StargaugeError(ValueError):
    """Base class for errors caused by input that prevents a job from running."""


class BadLineError(StargaugeError):
    """A strict load met a blank or malformed line."""


class LabelError(StargaugeError):
    """Raised when strict encoding encounters a missing or unseen label."""


class TrainingError(StargaugeError):
    """Raised when a model cannot be trained with the given examples or layer sizes."""


class ModelError(StargaugeError):
    """Raised when a model is missing, is invalid, or would be overwritten without permission."""


class StaleStateError(StargaugeError):
    """Raised when a job tries to resume from a checkpoint created with different data or settings."""


class SizeLimitError(StargaugeError):
    """Raised when data that every task must hold in memory exceeds the size limit."""
