"""Streaming aggregations of average fares."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, sequence, window
from pyspark.sql.streaming import DataStreamWriter

from fareloom.functions.dates import utc_date
from fareloom.functions.money import demand_class, demand_delta, to_dollars
from fareloom.functions.text import route_name
from fareloom.operators.history import (
    TOTALS_SCHEMA,
    filter_horizons,
    pivot_by_horizon,
    daily_totals,
    price_pool,
    pool_at,
    roll_up,
)
from fareloom.operators.routes import with_route_attributes, enrich_routes
from fareloom.scale.sizing import is_broadcastable
from fareloom.settings import BASE_HORIZON, NEAR_HORIZON
from fareloom.sources import folders
from fareloom.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    ROUTE,
    ROUTE_KEY,
    SEARCH,
    SERIES_KEY,
    STRING,
    build_schema,
)
from fareloom.sources.tables import empty_table, read_parquet
from fareloom.streaming.base import STATE_PARTITION_CONF, MergingJob, StreamJob

_COMPARED_HORIZONS = (NEAR_HORIZON, BASE_HORIZON)


class DailyAverages(MergingJob):
    """The average fare per day, route and horizon. Late fares always count toward their fetch date.

    Regions are not stored in the state but joined on every ``read``, so a route's new region
    applies to its whole history. Pass ``routes`` as a callable if the list may change during the
    job's lifetime.
    """

    inputs = (*SEARCH, "price_total")
    schema = build_schema(build_schema(fetch_date=DATE), SERIES_KEY, TOTALS_SCHEMA)
    partition_by = "fetch_date"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        routes: DataFrame | Callable[[], DataFrame],
    ) -> None:
        super().__init__(spark, folder)
        self.routes = routes

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return daily_totals(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return daily_totals(df)

    def read(self) -> DataFrame:
        routes = self.routes() if callable(self.routes) else self.routes
        daily_df = with_route_attributes(self.table.read(), routes).withColumn(
            "route", route_name()
        )
        group_cols = ("fetch_date", "region", "route", "days_ahead")
        return roll_up(daily_df, *group_cols).select(
            *group_cols,
            "n_prices",
            to_dollars("sum_cents").alias("sum_price"),
            price_pool().mean.alias("avg_price"),
        )


class RouteDemand(MergingJob):
    """The demand signal per route over seven-day sliding windows, keyed by window end date.

    The table stores daily sums, so a late fare updates only one day. The sums are aggregated into
    windows at read time.
    """

    WINDOW_DAYS = 7
    _SUMS = build_schema(
        **{f"cents_t{days}": DOUBLE for days in _COMPARED_HORIZONS},
        **{f"n_t{days}": LONG for days in _COMPARED_HORIZONS},
    )

    inputs = (*SEARCH, "price_total")
    schema = build_schema(ROUTE_KEY, _SUMS, fetch_date=DATE)
    partition_by = "fetch_date"

    def _added_up(self, df: DataFrame, date_col: str) -> DataFrame:
        return df.groupBy(*ROUTE, date_col).agg(
            *[F.sum(c).alias(c) for c in self._SUMS.names]
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        daily_df = pivot_by_horizon(
            filter_horizons(batch_df, *_COMPARED_HORIZONS),
            [*ROUTE, "fetch_date"],
            _COMPARED_HORIZONS,
        )
        return daily_df.select(self.schema.names)

    def combine(self, df: DataFrame) -> DataFrame:
        return self._added_up(df, "fetch_date")

    def read(self) -> DataFrame:
        window_ends = sequence(
            "fetch_date", date_add("fetch_date", self.WINDOW_DAYS - 1)
        )
        windowed_df = self.table.read().withColumn("last_date", explode(window_ends))
        averages = {f"avg_t{days}": pool_at(days).mean for days in _COMPARED_HORIZONS}
        return (
            self._added_up(windowed_df, "last_date")
            .withColumns(
                {
                    **averages,
                    "delta_pct": demand_delta(*map(pool_at, _COMPARED_HORIZONS)),
                }
            )
            .dropna(subset=list(averages))
            .withColumn("demand", demand_class("delta_pct"))
            .select(*ROUTE, "last_date", *averages, "delta_pct", "demand")
        )


class ClosedDays(StreamJob):
    """The daily average fare per region, emitted once and never updated.

    A day's window closes once a fare arrives with an event time ``watermark_delay`` past its end.
    The next micro-batch, which Spark runs even without new data, emits the day and evicts its
    state. Fares that arrive for that day afterwards are dropped.
    """

    inputs = ("id", *SEARCH, "price_total")
    schema = build_schema(
        fetch_date=DATE, region=STRING, days_ahead=INT, n_prices=LONG, avg_price=DOUBLE
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        routes: DataFrame,
        watermark_delay: str = "48 hours",
    ) -> None:
        super().__init__(spark, folder)
        self.routes = routes
        self.wait = watermark_delay
        self.path = f"{folder}/days"

    def _settings(self) -> dict[str, str]:
        # A route list too large to broadcast needs a shuffle join, so keep the full partition count.
        return STATE_PARTITION_CONF if is_broadcastable(self.routes) else {}

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        fares_df = enrich_routes(
            stream.withWatermark("fetched_at", self.wait), self.routes
        )
        daily_df = roll_up(
            fares_df, window("fetched_at", "1 day"), "region", "days_ahead"
        ).select(
            utc_date("window.start").alias("fetch_date"),
            "region",
            "days_ahead",
            "n_prices",
            price_pool().mean.alias("avg_price"),
        )
        return (
            daily_df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        if not folders.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return read_parquet(self.spark, self.path, self.schema)
