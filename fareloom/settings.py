"""Default business settings. Operators and jobs accept each of them as an argument."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Booking horizons, in days between the search date and the departure date.
NEAR_HORIZON = 7
BASE_HORIZON = 30
FAR_HORIZON = 90
HORIZONS = (NEAR_HORIZON, BASE_HORIZON, FAR_HORIZON)

# Demand is strong or weak when near-horizon fares differ from base-horizon fares by more than
# this percentage.
DEMAND_THRESHOLD = 3

# Maximum number of offers kept from the top of each search result.
MAX_OFFERS = 10

# Fetch modes in priority order, most trusted first.
FETCH_MODES = ("local", "fallback")

# Currency of stored prices, and the rates for converting to it when no usable FX quote exists.
HOME_CURRENCY = "USD"
FALLBACK_RATES = {"TRY": 0.0274, "EUR": 1.08, "GBP": 1.27}


@dataclass(frozen=True)
class IngestRules:
    """Rules for selecting which raw offers to ingest as fares and for converting their prices."""

    max_offers: int = MAX_OFFERS
    modes: tuple[str, ...] = FETCH_MODES
    fallback_rates: Mapping[str, float] = field(default_factory=FALLBACK_RATES.copy)

    def __post_init__(self) -> None:
        if self.max_offers < 1:
            raise ValueError(f"max_offers must be at least 1, not {self.max_offers}")
        if not self.modes:
            raise ValueError("at least one fetch mode is needed")
        if not all(rate > 0 for rate in self.fallback_rates.values()):
            raise ValueError(
                f"fallback rates must be positive: {dict(self.fallback_rates)}"
            )


DEFAULT_RULES = IngestRules()
