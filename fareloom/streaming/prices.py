"""Streaming jobs that track the latest fares and detect price drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, when

from fareloom.functions.dates import utc_date
from fareloom.functions.money import to_cents
from fareloom.operators.history import as_totals, filter_bookable, price_pool
from fareloom.scale.ordered import get_last_n_per_group, with_trailing_aggregates
from fareloom.sources.commits import AppendTable
from fareloom.sources.folders import stage, temporary_folder
from fareloom.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    SEARCH,
    SERIES,
    SERIES_KEY,
    TIMESTAMP,
    build_schema,
)
from fareloom.streaming.base import MergingJob

# Per-series state is hash-partitioned into buckets, and a batch rewrites only those it touches.
# Existing tables keep the bucket count they were created with, so this must not change.
N_BUCKETS = 64


def _series_bucket() -> Column:
    return pmod(F.hash(*SERIES), lit(N_BUCKETS))


class LatestFares(MergingJob):
    """Maintain the latest search for each route and booking horizon.

    A search's offers accumulate across batches, and a late search never overwrites a newer one.
    """

    _SUMS = build_schema(n_rows=LONG, n_prices=LONG, sum_cents=DOUBLE)

    inputs = ("id", *SEARCH, "price_total")
    schema = build_schema(
        SERIES_KEY,
        _SUMS,
        fetched_at=TIMESTAMP,
        cheapest=build_schema(price_total=DOUBLE, id=LONG),
        bucket=INT,
    )
    partition_by = "bucket"

    def observation_day(self) -> Column:
        return utc_date("fetched_at")

    def summarize(self, batch: DataFrame) -> DataFrame:
        priced_offer = when(col("price_total").isNotNull(), struct("price_total", "id"))
        offers = as_totals(batch).withColumns(
            {"cheapest": priced_offer, "bucket": _series_bucket()}
        )
        return self.combine(offers)

    def combine(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self._SUMS.names]
        searches = df.groupBy("bucket", *SEARCH).agg(
            *sums, F.min("cheapest").alias("cheapest")
        )
        return get_last_n_per_group(searches, SERIES, "fetched_at", 1)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *SEARCH,
            col("n_rows").alias("n_offers"),
            col("cheapest.price_total").alias("min_price"),
            price_pool().mean.alias("avg_price"),
            col("cheapest.id").alias("cheapest_id"),
        )


class PriceDropAlerts(MergingJob):
    """Alert on fares at least ``drop_pct`` percent below their route and horizon's recent low.

    Fares must arrive in id order across batches. The state is the last ``n_recent`` prices of each
    series. It is stored in a table rather than a stateful operator, so a hot route can still be
    split across many tasks.
    """

    _FARE = build_schema(
        build_schema(id=LONG, fetched_at=TIMESTAMP), SERIES_KEY, price_total=DOUBLE
    )

    inputs = ("id", *SEARCH, "price_total")
    is_final = True
    schema = build_schema(_FARE, bucket=INT)
    partition_by = "bucket"

    def __init__(
        self, spark: SparkSession, folder: str, drop_pct: int = 20, n_recent: int = 20
    ) -> None:
        super().__init__(spark, folder)
        self.alerts = AppendTable(
            spark, f"{folder}/alerts", build_schema(self._FARE, recent_low=DOUBLE)
        )
        self.drop_pct = drop_pct
        self.n_recent = n_recent

    def summarize(self, batch: DataFrame) -> DataFrame:
        return (
            filter_bookable(batch)
            .withColumn("bucket", _series_bucket())
            .select(self.schema.names)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return get_last_n_per_group(df, SERIES, "id", self.n_recent)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's alerts before updating the state, so a retry sees the old state."""
        with temporary_folder(self.spark) as folder:
            new_fares = stage(self.summarize(batch), folder)
            if not self.alerts.has_reached(batch_id):
                self.alerts.append(self._drops(new_fares), batch_id)
            self.table.merge(new_fares, self.combine, batch_id)

    def _drops(self, new_fares: DataFrame) -> DataFrame:
        fares = new_fares.withColumn("is_new", lit(True)).unionByName(
            self.table.read(self.table.partitions_of(new_fares)),
            allowMissingColumns=True,
        )
        trailing_aggs = {"recent_low": F.min("price_total"), "n_before": count("*")}
        scaled_threshold = to_cents("recent_low") * (100 - self.drop_pct)
        return with_trailing_aggregates(
            fares, trailing_aggs, SERIES, "id", self.n_recent
        ).filter(
            col("is_new")
            & (col("n_before") == self.n_recent)
            & (to_cents("price_total") * 100 <= scaled_threshold)
        )

    def read(self) -> DataFrame:
        return self.alerts.read().select(self.alerts.schema.names)
