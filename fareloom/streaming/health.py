"""Streaming jobs that monitor collection health from the fetch log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from fareloom.functions.dates import MICROS_PER_SECOND, time_slot, utc_date, week_start
from fareloom.functions.text import logged_route_name
from fareloom.operators.monitoring import (
    LOG_SERIES_KEY,
    failed,
    outcome_counts,
    succeeded,
)
from fareloom.scale.ordered import with_running_max
from fareloom.sources.commits import MergedTable
from fareloom.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    ROUTE,
    SEARCH,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from fareloom.streaming.base import STATE_PARTITION_CONF, MergingJob, StreamJob


class FetchHealth(StreamJob):
    """Count requests, errors and fallback-mode fetches per hour.

    State is one row per hour regardless of traffic, so it is never evicted and late rows are
    still counted.
    """

    inputs = ("fetched_at", "status", "n_records", "message")
    schema = build_schema(
        hour_start=TIMESTAMP,
        n_total=LONG,
        n_success=LONG,
        n_error=LONG,
        n_fallback=LONG,
        n_saved=LONG,
        error_rate=DOUBLE,
    )

    @property
    def _table(self) -> MergedTable:
        return MergedTable(self.spark, f"{self.folder}/table", self.schema)

    def _settings(self) -> dict[str, str]:
        return STATE_PARTITION_CONF

    def _publish(self, hourly_df: DataFrame, _batch_id: int) -> None:
        self._table.replace(hourly_df)

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        hourly_df = (
            stream.groupBy(F.window("fetched_at", "1 hour"))
            .agg(*outcome_counts())
            .withColumn("hour_start", col("window.start"))
        )
        return hourly_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def read(self) -> DataFrame:
        return self._table.read()


class RouteOutages(MergingJob):
    """Sessionize each route's errors into incidents, which late errors may extend or merge.

    Incidents are partitioned by the week of their last error. A batch rewrites only the
    partitions that could hold an incident ending no more than the maximum gap before its earliest
    error.
    """

    MAX_GAP_SECONDS = 36 * 3600

    inputs = ("route", "fetched_at", "status")
    schema = build_schema(
        route=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, n_errors=LONG, week=DATE
    )
    partition_by = "week"

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate errors into one row per route and time slot.

        A slot is as long as the maximum gap, so its errors always belong to the same incident.
        """
        return (
            batch.filter(failed())
            .groupBy(
                "route", time_slot("fetched_at", self.MAX_GAP_SECONDS).alias("slot")
            )
            .agg(
                F.min("fetched_at").alias("first_at"),
                F.max("fetched_at").alias("last_at"),
                count("*").alias("n_errors"),
            )
            .drop("slot")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy("route").orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("first_at") - unix_micros(previous_end)
        return (
            df.withColumn(
                "is_new", gap_micros > self.MAX_GAP_SECONDS * MICROS_PER_SECOND
            )
            .withColumn("incident", count_if("is_new").over(window))
            .groupBy("route", "incident")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_errors").alias("n_errors"),
            )
            .withColumn("week", week_start(utc_date("last_at")))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.retraction.everything:
            super().apply(batch, batch_id)
        if self.table.has_reached(batch_id):
            return
        cutoff = timestamp_seconds(
            unix_seconds(F.min("fetched_at")) - self.MAX_GAP_SECONDS
        )
        first_week = batch.filter(failed()).agg(week_start(utc_date(cutoff))).first()[0]
        if first_week is None:
            return
        weeks = [
            week for week in self.table.partitions() if week >= first_week.isoformat()
        ]
        intervals_df = (
            self.table.read(weeks).drop("week").unionByName(self.summarize(batch))
        )
        self.table.replace(self.combine(intervals_df), batch_id, weeks)

    def read(self) -> DataFrame:
        return self.table.read().drop("week")


class ConfirmedRequests(MergingJob):
    """Find searches with a success logged within ``MAX_DELAY`` of their start.

    The job takes two streams, in this order: fares and log rows. Either side may arrive
    arbitrarily late, so both are stored in the table. A running maximum in reverse time order
    finds each search's next success without a range join.
    """

    MAX_DELAY = timedelta(seconds=120)
    _EVENT = build_schema(SERIES_KEY, route=STRING, fetched_at=TIMESTAMP, day=DATE)

    inputs = (*SEARCH, "route", "status")
    schema = build_schema(_EVENT, n_fares=LONG, confirmed_at=TIMESTAMP)
    partition_by = "day"

    def _input(self, *streams: DataFrame) -> DataFrame:
        """Union fares and logged successes into one stream. Only fares have a non-null origin."""
        fares, log = streams
        offers = fares.select(*SEARCH, logged_route_name().alias("route"))
        successes = log.filter(succeeded()).select(
            *LOG_SERIES_KEY, "fetched_at", "status"
        )
        return offers.unionByName(successes, allowMissingColumns=True)

    def observation_day(self) -> Column:
        return when(col("origin").isNotNull(), col("day"))

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Count fares per event and assign each event to its day partitions.

        A success just after midnight may confirm a search from the previous day, so it is
        assigned to both days.
        """
        event_time = col("fetched_at")
        earliest_search = when(
            col("origin").isNull(), event_time - self.MAX_DELAY
        ).otherwise(event_time)
        days = array(utc_date(earliest_search), utc_date(event_time))
        return (
            batch.groupBy(*self.inputs)
            .agg(count("origin").alias("n_fares"))
            .withColumn("day", explode(array_distinct(days)))
            .to(self.schema)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        is_success = col("origin").isNull()
        negated_micros = -unix_micros("fetched_at")
        # On equal timestamps the success sorts first, so the search's running max includes it.
        events_df = df.withColumn(
            "step", negated_micros * 2 + (~is_success).cast("int")
        )
        running_max_df = with_running_max(
            events_df,
            "nearest",
            when(is_success, negated_micros),
            [*LOG_SERIES_KEY, "day"],
            "step",
        )
        next_success = timestamp_micros(-col("nearest"))
        is_within_delay = next_success <= col("fetched_at") + self.MAX_DELAY
        return running_max_df.groupBy(self._EVENT.names).agg(
            F.sum("n_fares").alias("n_fares"),
            F.min(when(is_within_delay, next_success)).alias("confirmed_at"),
        )

    def read(self) -> DataFrame:
        confirmed_df = self.table.read().dropna(subset=[*ROUTE, "confirmed_at"])
        return confirmed_df.select(*SEARCH, "n_fares", "confirmed_at")
