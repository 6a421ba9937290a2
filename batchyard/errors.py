"""Job exceptions and validation helpers."""


class VerificationError(RuntimeError):
    """Raised when a job's input or output fails validation."""


class SizeLimitExceededError(RuntimeError):
    """Raised when data that must be small, such as a list of stores, exceeds its size limit."""


def verify(condition: bool, message: str) -> None:
    """Raise ``VerificationError`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise VerificationError(message)


def require_positive(**parameters: float) -> None:
    """Fail fast with ``ValueError`` if any count or size is zero or negative."""
    for name, value in parameters.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")
