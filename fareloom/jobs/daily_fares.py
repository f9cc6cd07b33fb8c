"""Keep the published daily fares in sync as the history is appended to, corrected or replaced.

Aggregates are stored in a daily summary with no region column. Each route's region and the latest
log rows are published separately as small tables. Regions are joined at read time, so reassigning a
route applies to its entire history without rewriting any aggregates.
"""

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs.maintain import daily_summary_table, refresh_summary_from_tables
from fareloom.operators import monitoring
from fareloom.operators.history import price_pool
from fareloom.operators.routes import with_route_attributes, drop_superseded_entries
from fareloom.sources.commits import PublishedTableSet
from fareloom.sources.schemas import FETCH_LOG, ROUTES, SERIES
from fareloom.sources.tables import Tables

RECENT_LOG_ROWS = 100


def daily_fares(totals: DataFrame, routes: DataFrame) -> DataFrame:
    """Return daily totals in the published schema, with region, counts and average price."""
    return with_route_attributes(totals, routes).select(
        "fetch_date",
        *SERIES,
        "region",
        "n_rows",
        "n_prices",
        price_pool().mean.alias("avg_price"),
    )


class DailyFares:
    """The daily fares dataset published in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.summary = daily_summary_table(spark, f"{folder}/summary")
        self.publication = PublishedTableSet(spark, folder)

    def refresh(self, tables: Tables) -> None:
        """Refresh from a store's fares, routes and fetch log, skipping writes for unchanged data."""
        refresh_summary_from_tables(tables, self.summary.path)
        input_versions = {name: tables.stamp(name) for name in ("routes", "fetch_log")}
        if input_versions != self.publication.note():
            recent = monitoring.recent_fetch_log(
                tables.log_tail(RECENT_LOG_ROWS), RECENT_LOG_ROWS
            )
            outputs = {
                "routes": drop_superseded_entries(tables.routes),
                "recent_fetch_log": recent,
            }
            self.publication.publish(outputs, input_versions)

    def read(self) -> DataFrame:
        """Return one row per date, route and horizon, as of the last refresh."""
        return daily_fares(self.summary.read(), self.publication.read("routes", ROUTES))

    def recent_log(self) -> DataFrame:
        """Return the log rows with the highest ids, as of the last refresh."""
        return self.publication.read("recent_fetch_log", FETCH_LOG)
