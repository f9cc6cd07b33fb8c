"""Collection health metrics, computed from the fetch log and reconciled with the fare history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    least,
    max_by,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from fareloom.functions.dates import utc_date
from fareloom.functions.text import logged_route_name
from fareloom.operators.history import as_totals, latest_date, with_fetch_date
from fareloom.operators.routes import get_listed_routes
from fareloom.scale.lookup import join_lookup
from fareloom.scale.ordered import with_running_max
from fareloom.sources.schemas import (
    ERROR,
    FETCH_LOG,
    MODE_PREFIX,
    ROUTE,
    SERIES,
    SUCCESS,
)

LOG_SERIES_KEY = ("route", "days_ahead")


def succeeded() -> Column:
    """Check whether a log row records a success."""
    return col("status") == SUCCESS


def failed() -> Column:
    """Check whether a log row records an error."""
    return col("status") == ERROR


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for the outcome counts and error rate of a group of log rows."""
    used_fallback = succeeded() & (col("message") == f"{MODE_PREFIX}fallback")
    return [
        count("*").alias("n_total"),
        count_if(succeeded()).alias("n_success"),
        count_if(failed()).alias("n_error"),
        count_if(used_fallback).alias("n_fallback"),
        zeroifnull(F.sum("n_records")).alias("n_saved"),
        try_divide(count_if(failed()), count("*")).alias("error_rate"),
    ]


def recent_fetch_log(log: DataFrame, n: int = 20) -> DataFrame:
    """Return the last ``n`` log rows by descending id, so late-arriving rows count as recent."""
    return log.select(FETCH_LOG.names).orderBy(desc("id")).limit(n)


def fetch_health(log: DataFrame, n: int = 100) -> DataFrame:
    """Count successes and errors among the ``n`` most recent requests."""
    return (
        recent_fetch_log(log, n)
        .agg(*outcome_counts())
        .select("n_total", "n_success", "n_error")
    )


def run_health(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each run's errors, fallback usage, and start and last log times.

    A log row belongs to the latest run started at or before it. Runs are exploded to one row per
    day they span, so the log is matched with an equi-join on the day and is never sorted.
    """
    last_start_day = runs.agg(utc_date(F.max("started_at"))).scalar()
    # There is about one run per day regardless of network size, so an unpartitioned window is safe.
    next_start = lead("started_at").over(Window.orderBy("started_at", "run_id"))
    run_days = (
        runs.select("run_id", "started_at", next_start.alias("next_start"))
        .withColumn("last_day", coalesce(utc_date("next_start"), last_start_day))
        .withColumn("day", explode(sequence(utc_date("started_at"), "last_day")))
    )
    logged_at = col("fetched_at")
    ends_at = col("next_start")
    dated_log = log.withColumn("day", least(utc_date(logged_at), last_start_day))
    return (
        join_lookup(dated_log, run_days, ["day"], "inner")
        .filter(
            (logged_at >= col("started_at"))
            & (ends_at.isNull() | (logged_at < ends_at))
        )
        .groupBy("run_id", "started_at")
        .agg(F.max(logged_at).alias("last_logged_at"), *outcome_counts())
        .withColumnRenamed("n_total", "n_requests")
        .drop("n_success")
    )


def failure_streaks(log: DataFrame, min_errors: int = 2) -> DataFrame:
    """Find streaks of consecutive errors per route and horizon, and flag the ongoing ones.

    All errors in a streak follow the same non-error row, so its id serves as the grouping key.
    """
    outcomes = log.select(*LOG_SERIES_KEY, "id", "fetched_at", failed().alias("failed"))
    non_error_id = when(~col("failed"), col("id"))
    streaks = (
        with_running_max(outcomes, "last_good_id", non_error_id, LOG_SERIES_KEY, "id")
        .filter("failed")
        .groupBy(*LOG_SERIES_KEY, "last_good_id")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("n_errors"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
        .filter(col("n_errors") >= min_errors)
        .drop("last_good_id")
    )
    ongoing_failures = (
        outcomes.groupBy(*LOG_SERIES_KEY)
        .agg(F.max("id").alias("last_id"), max_by("failed", "id").alias("ongoing"))
        .filter("ongoing")
        .select("last_id", "ongoing")
    )
    return (
        streaks.join(ongoing_failures, "last_id", "left")
        .fillna({"ongoing": False})
        .select(*streaks.columns, "ongoing")
    )


def reconcile_log_fares(history: DataFrame, log: DataFrame) -> DataFrame:
    """Find the days, routes and horizons whose logged and stored fare counts differ.

    Both sides are unioned and aggregated once, which takes one shuffle and avoids an outer join.
    """
    keys = ("fetch_date", *LOG_SERIES_KEY)
    stored = (
        as_totals(history)
        .withColumn("route", logged_route_name())
        .select(*keys, "n_rows")
    )
    logged = with_fetch_date(log).filter(succeeded()).select(*keys, "n_records")
    n_logged = col("n_logged")
    n_stored = col("n_stored")
    mismatch_type = (
        when(n_logged == 0, "unlogged")
        .when(n_stored == 0, "lost")
        .when(n_stored > n_logged, "surplus")
        .otherwise("short")
    )
    return (
        stored.unionByName(logged, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            zeroifnull(F.sum("n_records")).alias("n_logged"),
            zeroifnull(F.sum("n_rows")).alias("n_stored"),
        )
        .filter(n_logged != n_stored)
        .withColumn("finding", mismatch_type)
    )


def collection_gaps(history: DataFrame, log: DataFrame) -> DataFrame:
    """Find date gaps in each series and count their logged errors; zero means no search was made."""
    next_fetch_date = lead("fetch_date").over(
        Window.partitionBy(*SERIES).orderBy("fetch_date")
    )
    gaps = (
        with_fetch_date(history)
        .select(*SERIES, "fetch_date")
        .distinct()
        .select(
            *SERIES,
            date_add("fetch_date", 1).alias("gap_start"),
            date_sub(next_fetch_date, 1).alias("gap_end"),
        )
        .withColumn("n_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("n_days") > 0)
    )
    missing_days = gaps.select(
        "*",
        logged_route_name().alias("route"),
        explode(sequence("gap_start", "gap_end")).alias("fetch_date"),
    )
    join_keys = [*LOG_SERIES_KEY, "fetch_date"]
    daily_errors = with_fetch_date(log).filter(failed()).groupBy(join_keys).count()
    return (
        missing_days.join(daily_errors, join_keys, "left")
        .groupBy(gaps.columns)
        .agg(zeroifnull(F.sum("count")).alias("n_errors"))
    )


def route_freshness(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Classify each configured or observed route as current, stale, never seen or unlisted."""
    observed = (
        as_totals(history)
        .groupBy(*ROUTE)
        .agg(
            F.max("last_fetch").alias("last_fetch"),
            count_distinct("fetch_date").alias("n_days"),
        )
    )
    state = (
        when(col("listed").isNull(), "unlisted")
        .when(col("last_fetch").isNull(), "never_seen")
        .when(col("days_behind") == 0, "current")
        .otherwise("stale")
    )
    return (
        observed.join(get_listed_routes(routes), list(ROUTE), "full")
        .fillna({"n_days": 0})
        .withColumn(
            "days_behind", datediff(latest_date(history), utc_date("last_fetch"))
        )
        .select(*ROUTE, "last_fetch", "n_days", "days_behind", state.alias("state"))
    )


def compute_store_growth(
    fares: DataFrame, log: DataFrame, last_fare_id: int, last_log_id: int
) -> DataFrame:
    """Count each table's total rows and rows after the given id, plus errors, per route and horizon."""
    fare_counts = fares.groupBy(logged_route_name().alias("route"), "days_ahead").agg(
        count("*").alias("n_fares"),
        count_if(col("id") > last_fare_id).alias("n_new_fares"),
    )
    log_counts = log.groupBy(*LOG_SERIES_KEY).agg(
        count("*").alias("n_logged"),
        count_if(col("id") > last_log_id).alias("n_new_logged"),
        count_if(failed()).alias("n_errors"),
    )
    return fare_counts.join(log_counts, list(LOG_SERIES_KEY), "full").fillna(0)
