"""Configurable fraud detection parameters."""

from dataclasses import dataclass
from decimal import Decimal

# Minimum score for each risk band above "low".
MEDIUM_RISK_SCORE = 10
HIGH_RISK_SCORE = 30
CRITICAL_RISK_SCORE = 50

# Hours of the day that count as night (start inclusive, end exclusive).
NIGHT_HOURS = (0, 6)


@dataclass(frozen=True)
class RuleLimits:
    """Daily limits per card. A card-day is flagged only if a value strictly exceeds its limit."""

    max_tx: int = 10
    max_cities: int = 3
    max_amount: int | Decimal = 1000


@dataclass(frozen=True)
class ScoreWeights:
    """Weights used to compute a card-day's risk score. They are independent of the rule limits."""

    per_transaction: int = 2
    per_city: int = 5
    per_error: int = 10
    per_night_transaction: int = 3
    high_amount_bonus: int = 15
    high_amount_above: int | Decimal = 1000


@dataclass(frozen=True)
class ExportLayout:
    """The file or folder names in an export, and whether its quoted CSV fields span lines.

    With ``multiline``, each file is read by one task and a malformed record fails the job.
    """

    transactions: str = "transactions.csv"
    cards: str = "cards.csv"
    holders: str = "holders.csv"
    categories: str = "categories.json"
    multiline: bool = False


DEFAULT_LAYOUT = ExportLayout()
DEFAULT_LIMITS = RuleLimits()
DEFAULT_WEIGHTS = ScoreWeights()
