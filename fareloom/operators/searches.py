"""Search planning for the collector: the searches each run requires and those still pending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    posexplode,
    sequence,
    when,
)

from fareloom.operators.offers import compute_request_outcomes
from fareloom.scale.lookup import join_lookup
from fareloom.scale.ordered import with_row_number
from fareloom.settings import DEFAULT_RULES, HORIZONS, IngestRules
from fareloom.sources.schemas import ROUTE, SERIES

# Size of the request id range reserved for each run. A 64-bit id allows for nine million runs.
IDS_PER_RUN = 10**12


def build_search_grid(
    runs: DataFrame, routes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build the cross product of runs, route list entries and horizons.

    Request ids increase by run, entry and horizon. They are derived from row numbers in ``runs``
    and ``routes``, so they work for any key values and stay stable when runs or entries are
    appended. To plan a single run, pass all runs and filter the result.
    """
    horizons = sorted(set(horizons))
    run_numbers = sequence(lit(1).cast("long"), runs.agg(count("*")).scalar())
    numbered_runs = with_row_number(
        runs.select("run_id", "run_date"), "run_place", [], "run_id"
    )
    route_runs = (
        with_row_number(routes, "route_place", [], "route_ord")
        # Each entry explodes into hundreds of rows, so input size is a poor guide to parallelism.
        .repartition(routes.sparkSession.sparkContext.defaultParallelism, "route_ord")
        .withColumn("run_places", run_numbers)
        .withColumn("run_place", explode("run_places"))
    )
    request_id = (
        col("run_place") * IDS_PER_RUN
        + col("route_place") * len(horizons)
        + col("step")
    )
    return (
        join_lookup(
            route_runs, numbered_runs, ["run_place"], "inner", row_key=["route_ord"]
        )
        .select("*", posexplode(lit(horizons)).alias("step", "days_ahead"))
        .select(
            "run_id",
            "route_ord",
            "days_ahead",
            *ROUTE,
            "label",
            date_add("run_date", "days_ahead").alias("departure_date"),
            request_id.alias("request_id"),
        )
    )


def find_pending_searches(
    responses: DataFrame,
    runs: DataFrame,
    routes: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the searches that have no successful request in the latest run in ``responses``."""
    latest_run_id = responses.agg(F.max("run_id")).scalar()
    request_counts = (
        compute_request_outcomes(
            responses.filter(col("run_id") == latest_run_id), rules
        )
        .groupBy(*SERIES)
        .agg(count("*").alias("n_made"), count("winning_mode").alias("n_succeeded"))
    )
    run_date = (
        runs.filter(col("run_id") == latest_run_id).agg(F.max("run_date")).scalar()
    )
    return (
        routes.select(*ROUTE)
        .distinct()
        .withColumn("days_ahead", explode(lit(sorted(set(horizons)))))
        .join(request_counts, list(SERIES), "left")
        .fillna({"n_made": 0, "n_succeeded": 0})
        .filter((col("n_succeeded") == 0) & latest_run_id.isNotNull())
        .select(
            latest_run_id.alias("run_id"),
            *SERIES,
            date_add(run_date, "days_ahead").alias("departure_date"),
            when(col("n_made") > 0, "failed")
            .otherwise("not_requested")
            .alias("reason"),
            col("n_made").alias("n_failed"),
        )
    )
