"""Planning assumptions and job defaults."""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

PEOPLE_PER_KIT = 5
MONSOON_MONTHS = (6, 7, 8, 9)
SEASON_LENGTH = len(MONSOON_MONTHS)

# A stress scenario assumes weather that is exceeded in one year out of ten.
STRESS_QUANTILE = 0.9
SCENARIO_LABEL = "Historical P90 same-month stress scenario for %s"
NO_SCENARIO_LABEL = "Forecast scenario not recorded"

# Differences between measurements below this threshold are treated as rounding error.
TOLERANCE = 1e-6

# Two districts tie on an urgency signal if a chain of gaps within this tolerance links their values.
SIGNAL_TOLERANCE = 1e-9

HOLDOUT_START = date(2025, 1, 1)
FALLBACK_TRAIN_FRACTION = 0.8

# Fallback coordinates for districts without a centroid.
DEFAULT_LATITUDE = 26.2
DEFAULT_LONGITUDE = 92.6

LOW, MEDIUM, HIGH = RISK_LEVELS = ("Low", "Medium", "High")
AT_RISK_LEVELS = (HIGH, MEDIUM)


class HistoryMode(StrEnum):
    """Whether rolling means of affected people and kits include the current row's month.

    ``CURRENT_ROW`` leaks the target into the features, which inflates holdout accuracy.
    ``PAST_ONLY`` uses only data available before the month.
    """

    CURRENT_ROW = "current_row"
    PAST_ONLY = "past_only"


@dataclass(frozen=True)
class AllocationPolicy:
    """Parameters for deriving risk level, stock and action from predicted district demand."""

    medium_share: float = 0.40
    high_share: float = 0.75
    default_error_kits: float = 250.0
    default_stock_kits: int = 250
    stock_share: float = 0.35
    shortage_action: str = "Pre-position additional kits before the forecast month"
    covered_action: str = "Monitor; current stock sufficient"


DEFAULT_POLICY = AllocationPolicy()
