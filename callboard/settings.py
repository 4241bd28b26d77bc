"""Default business settings. Every operator takes these as parameters."""

from __future__ import annotations

import datetime as dt

# Dialled numbers (DNIS) whose calls make up the KPI board, compared as exact text.
DEFAULT_NUMBERS: tuple[str, ...] = ("15555550100", "5555550100")

# A day whose rounded drift is strictly above this percentage needs review.
DEFAULT_DRIFT_THRESHOLD: float = 2.0

# Queue reports cover these business hours only (inclusive, wall-clock).
BUSINESS_START = "08:00:00"
BUSINESS_END = "16:59:59"

# Queue labels the loader routes; anything else is reported as 'unknown'.
ROUTED_LABELS: tuple[str, ...] = ("english", "french", "ai")

# The dates judged when none are given, both included.
FIRST_DATE = dt.date(2025, 1, 1)
LAST_DATE = dt.date(2025, 4, 30)

# Loads of this date and later ones are undone when no date is given.
UNDO_FROM = dt.date(2025, 4, 20)
