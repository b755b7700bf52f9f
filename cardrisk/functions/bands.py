"""Labelled bands for bucketing amounts, credit scores and risk scores."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, when

from cardrisk.settings import CRITICAL_RISK_SCORE, HIGH_RISK_SCORE, MEDIUM_RISK_SCORE


@dataclass(frozen=True)
class Bands:
    """Contiguous ranges. ``starts`` holds the inclusive lower bound of each band but the first."""

    labels: tuple[str, ...]
    starts: tuple[int | Decimal, ...]

    def label(self, value: Column) -> Column:
        """Return the band label for a value, or null if the value is null."""
        band = when(value < self.starts[0], self.labels[0])
        for start, label in sorted(
            zip(self.starts, self.labels[1:], strict=True), reverse=True
        ):
            band = band.when(value >= start, label)
        return band

    def position(self, label: Column) -> Column:
        """Return a sort key that orders labels by their ranges."""
        return array_position(lit(list(self.labels)), label)


# 50 and 200 are inclusive upper bounds, so the next band starts one cent higher.
AMOUNT_BANDS = Bands(
    ("<10", "10-50", "50-200", ">200"), (10, Decimal("50.01"), Decimal("200.01"))
)
CREDIT_BANDS = Bands(("<600", "600-699", "700-799", "800+"), (600, 700, 800))
RISK_BANDS = Bands(
    ("low", "medium", "high", "critical"),
    (MEDIUM_RISK_SCORE, HIGH_RISK_SCORE, CRITICAL_RISK_SCORE),
)
