"""Action history settings: action type codes, lookback window and maximum length."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Codes for the ``action_type`` column. Only PADDING marks an empty slot; item 0 can be a real product.
PADDING = 0
CLICK = 1
CART = 2
ORDER = 3

ACTION_TYPES = {"click": CLICK, "cart": CART, "order": ORDER}

Day = date | str


def as_date(day: Day) -> date:
    """Convert a ``date``, ``datetime`` or ``YYYY-MM-DD`` string to a ``date``."""
    if isinstance(day, str):
        return date.fromisoformat(day)
    return date(day.year, day.month, day.day)


@dataclass(frozen=True)
class HistorySpec:
    """Limits a customer's history to the latest ``max_actions`` actions within the last ``lookback_days`` days."""

    lookback_days: int = 365
    max_actions: int = 1000

    def __post_init__(self) -> None:
        if self.lookback_days < 1 or self.max_actions < 1:
            raise ValueError(
                f"lookback_days and max_actions must be positive, got {self}"
            )

    def window_start(self, day: Day) -> date:
        """Return the inclusive start date of the lookback window for ``day``."""
        return as_date(day) - timedelta(days=self.lookback_days)


DEFAULT_SPEC = HistorySpec()
