"""Price arithmetic that does not depend on the order in which rows are summed.

Prices are summed as whole cents stored in doubles. These sums are exact up to 90 trillion dollars
and, unlike 64-bit integers, cannot overflow because of a single misparsed outlier.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, when

from fareloom.functions import ColumnOrName, as_column
from fareloom.settings import DEMAND_THRESHOLD


def to_cents(price: ColumnOrName) -> Column:
    """Convert a stored price to whole cents."""
    return rint(as_column(price) * 100)


def to_dollars(cents: ColumnOrName) -> Column:
    """Convert cents to dollars."""
    return as_column(cents) / 100


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round the exact binary value of a double to cents, using half-even rounding.

    Spark's ``round`` and ``bround`` use the shortest decimal representation of a double, so they
    treat 2.675 as a tie although its binary value is slightly lower. Here apparent ties are broken
    by the rounding error of multiplying by 100, computed exactly by writing 100 as 128 - 32 + 4.
    """
    amount = as_column(amount)
    scaled = amount * 100
    error = amount * 128 - scaled - amount * 32 + amount * 4
    tie_breaker = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 2
    ).otherwise(0)
    return to_dollars(rint(scaled + tie_breaker))


@dataclass(frozen=True, eq=False)
class PricePool:
    """Sum and count of a set of prices, so that means always weight each offer equally."""

    cents: Column
    count: Column

    @property
    def mean(self) -> Column:
        """The mean price in dollars; null for an empty pool."""
        return try_divide(self.cents, self.count * 100)

    def percent_change_from(self, baseline: "PricePool") -> Column:
        """Return the percent change in mean; null if a pool is empty or the baseline mean is 0.

        Cross-multiplying leaves a single rounding step, so equal means give exactly 0 and a change
        that falls exactly on a threshold is not rounded past it.
        """
        denominator = baseline.cents * self.count
        return try_divide(
            (self.cents * baseline.count - denominator) * 100, denominator
        )


def demand_delta(near: PricePool, base: PricePool) -> Column:
    """Return the percent change of fares close to departure; null unless both means exceed 0."""
    return when(near.cents > 0, near.percent_change_from(base))


def demand_class(
    delta_pct: ColumnOrName, threshold: float = DEMAND_THRESHOLD
) -> Column:
    """Classify demand as Strong (fares rising), Weak (falling) or Neutral; null without a delta."""
    delta_pct = as_column(delta_pct)
    return (
        when(delta_pct > threshold, "Strong")
        .when(delta_pct < -threshold, "Weak")
        .when(delta_pct.isNotNull(), "Neutral")
    )
