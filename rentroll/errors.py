"""Exceptions that callers of a job can handle."""


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse yet."""


class BadInputError(ValueError):
    """Raised when a job in strict mode encounters invalid input. Nothing is published."""

    def __init__(self, count: int, description: str):
        super().__init__(f"{count} {description}")
        self.count = count


class MalformedCardError(BadInputError):
    """Raised when pages contain a listing card with a missing price, link or title."""

    def __init__(self, count: int):
        super().__init__(
            count, "page(s) hold a card without a price, a link or a title"
        )


class UnparseableRowsError(BadInputError):
    """Raised when the price, room count or floor area of raw listings cannot be parsed."""

    def __init__(self, count: int):
        super().__init__(
            count, "raw row(s) have no readable price, rooms or floor area"
        )


class ConflictError(RuntimeError):
    """Raised when a job would lose rows from a table maintained by a streaming query. Nothing is modified."""
