"""Predict an offer's price from its route, horizon, airline, stops and weekday.

The log price is modeled as a level plus an offer effect plus a weekday effect. Each component is
estimated on a hierarchy of groups, with every group shrunk towards the estimate of the coarser
one. Rare or unseen routes and carriers therefore fall back to network-wide estimates.

Model size grows with the network, so it is stored as tables and applied with a series of joins.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    lit,
    log,
    log2,
    try_divide,
    weekday,
)

from fareloom.functions.text import carrier_name
from fareloom.models import clamp
from fareloom.operators.distribution import compute_median_prices
from fareloom.operators.history import (
    filter_bookable,
    latest_date,
    filter_latest_days,
    with_fetch_date,
)
from fareloom.operators.routes import with_route_attributes
from fareloom.scale.lookup import join_lookup
from fareloom.sources.commits import PublishedTableSet
from fareloom.sources.folders import stage, temporary_folder
from fareloom.sources.schemas import ROUTE, SERIES

# Table name to grouping keys for each price component, ordered from coarse to fine.
LEVEL_GROUPS = {"distances": ("distance_band",), "routes": ROUTE, "series": SERIES}
OFFER_GROUPS = {
    "stops": ("n_stops",),
    "carriers": ("n_stops", "carrier"),
    "route_carriers": (*ROUTE, "n_stops", "carrier"),
}
WEEKDAY_GROUPS = {"weekdays": ("weekday",), "route_weekdays": (*ROUTE, "weekday")}

# Shrinkage prior: the weight, in offers, given to the coarser estimate of an effect.
PRIOR_OFFERS = 5
# Log prices are clipped to within this distance of their series' median.
MAX_DEVIATION = 1.0
# Half-life in days of the recency weights used to estimate a route's current level.
HALF_LIFE = 7

# Offers with the same values in these columns form a cell and get the same prediction.
_CELL_KEY = (*SERIES, "n_stops", "carrier", "weekday")


def _with_features(fares: DataFrame) -> DataFrame:
    return fares.withColumns(
        {
            "carrier": carrier_name("airline"),
            "n_stops": coalesce("stops", lit(-1)),
            "weekday": weekday("departure_date"),
        }
    )


def _distance_band() -> Column:
    """Bucket distance into log-scale bands spanning a factor of about 1.4 each; -1 if unknown."""
    return coalesce(floor(log2("distance_km") * 2), lit(-1)).alias("distance_band")


def _aggregate_deviations(fares: DataFrame) -> DataFrame:
    """Sum log deviations from the series median per cell, unweighted and recency-weighted."""
    offers = _with_features(with_fetch_date(filter_bookable(fares)))
    deviation = clamp(log(col("price_total") / col("median_price")), MAX_DEVIATION)
    recency_weight = col("recency")
    return (
        join_lookup(offers, compute_median_prices(fares, SERIES), SERIES, "inner")
        .withColumn(
            "recency",
            F.pow(0.5, datediff(latest_date(fares), "fetch_date") / HALF_LIFE),
        )
        .groupBy(*_CELL_KEY, "median_price")
        .agg(
            count("*").alias("weight"),
            F.sum(deviation).alias("deviation"),
            F.sum(recency_weight).alias("recent_weight"),
            F.sum(deviation * recency_weight).alias("recent_deviation"),
        )
    )


def _build_training_cells(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each cell's weight and its contribution to the ``level`` and ``effect`` totals."""

    def sum_over_route(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*ROUTE))

    weight = col("weight")
    drift = sum_over_route("recent_deviation") / (
        sum_over_route("recent_weight") + PRIOR_OFFERS
    )
    # A route's mean deviation belongs to its level; subtract it so effects don't double-count it.
    route_mean = sum_over_route("deviation") / sum_over_route("weight")
    return with_route_attributes(_aggregate_deviations(fares), routes).select(
        *_CELL_KEY,
        _distance_band(),
        weight,
        ((log("median_price") + drift) * weight).alias("level"),
        (col("deviation") - route_mean * weight).alias("effect"),
    )


def _build_model_tables(cells: DataFrame) -> dict[str, DataFrame]:
    components = {
        "level": {"network": ()} | LEVEL_GROUPS,
        "effect": OFFER_GROUPS | WEEKDAY_GROUPS,
    }
    return {
        name: cells.groupBy(*keys).agg(
            F.sum("weight").alias("weight"), F.sum(component).alias("total")
        )
        for component, groups in components.items()
        for name, keys in groups.items()
    }


@dataclass(frozen=True)
class FarePriceModel:
    """A trained price model, stored as one table of group weights and totals per grouping."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def train(cls, fares: DataFrame, routes: DataFrame, path: str) -> "FarePriceModel":
        """Train on fares with a positive price and save the model to ``path``."""
        spark = fares.sparkSession
        with temporary_folder(spark) as staging_dir:
            cells = stage(_build_training_cells(fares, routes), staging_dir)
            return cls(
                PublishedTableSet(spark, path).publish(_build_model_tables(cells))
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FarePriceModel":
        """Load the latest model saved at ``path``."""
        table_names = ("network", *LEVEL_GROUPS, *OFFER_GROUPS, *WEEKDAY_GROUPS)
        return cls(
            {name: PublishedTableSet(spark, path).read(name) for name in table_names}
        )

    def price(self, fares: DataFrame, routes: DataFrame) -> DataFrame:
        """Add ``predicted_price``, which is null only if the training set was empty.

        Predictions are computed per distinct cell, so the fares themselves are joined only once.
        """
        offers = _with_features(fares)
        network_level = (
            self.tables["network"].select(try_divide("total", "weight")).scalar()
        )
        cells = with_route_attributes(
            offers.select(*_CELL_KEY).distinct(), routes
        ).select(*_CELL_KEY, _distance_band(), network_level.alias("level"))
        cells = self._refine(cells, "level", LEVEL_GROUPS, prior_weight=0)
        for component, groups in (
            ("offer_effect", OFFER_GROUPS),
            ("weekday_effect", WEEKDAY_GROUPS),
        ):
            cells = self._refine(
                cells.withColumn(component, lit(0.0)), component, groups, PRIOR_OFFERS
            )
        log_price = col("level") + col("offer_effect") + col("weekday_effect")
        predictions = cells.select(*_CELL_KEY, exp(log_price).alias("predicted_price"))
        return join_lookup(offers, predictions, _CELL_KEY).select(
            *fares.columns, "predicted_price"
        )

    def _refine(
        self,
        cells: DataFrame,
        component: str,
        groups: Mapping[str, tuple[str, ...]],
        prior_weight: int,
    ) -> DataFrame:
        """Update column ``component`` from each finer group, using its current value as prior."""
        prior = col(component)
        posterior = (col("total") + prior * prior_weight) / (
            col("weight") + prior_weight
        )
        for name, keys in groups.items():
            cells = cells.join(self.tables[name], list(keys), "left")
            cells = cells.withColumn(component, coalesce(posterior, prior)).drop(
                "total", "weight"
            )
        return cells


def train_and_price_latest_fares(
    fares: DataFrame, routes: DataFrame, model_path: str, n_days: int = 14
) -> DataFrame:
    """Train and save a model on all but the latest ``n_days``, then price the held-out offers."""
    age_days = datediff(latest_date(fares), "fetch_date")
    model = FarePriceModel.train(
        with_fetch_date(fares).filter(age_days >= n_days), routes, model_path
    )
    return model.price(filter_bookable(filter_latest_days(fares, n_days)), routes)
