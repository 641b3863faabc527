"""User-configurable load settings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Column-level thresholds for type inference and data quality.

    Attributes:
        min_match_share: Minimum share of a column's values that must be numbers, or dates of one format,
            for that type to be inferred.
        accept_share: Maximum failure rate graded ACCEPT.
        warn_share: Maximum failure rate graded WARN; anything higher is graded BLOCK.
        assume_brazilian: Parse ``4.250`` as 4250 when no other value in the column shows whether the dot
            is a decimal or thousands separator. When false, such a column stays text.
    """

    min_match_share: float = 0.95
    accept_share: float = 0.001
    warn_share: float = 0.01
    assume_brazilian: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.min_match_share <= 1:
            raise ValueError("min_match_share must be above 0 and at most 1")
        if not 0 <= self.accept_share <= self.warn_share <= 1:
            raise ValueError("expected 0 <= accept_share <= warn_share <= 1")


DEFAULT_THRESHOLDS = Thresholds()
