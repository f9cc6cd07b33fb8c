"""Incremental rollups of the daily summary. A refresh re-aggregates only the changed months.

The daily summary scales with routes times days. Full-history metrics need only monthly totals per
route, which are a thirtieth of the size, and the regional charts need only daily totals per region.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from fareloom.operators.dashboard import regional_days
from fareloom.operators.history import TOTALS_SCHEMA, month, monthly_totals
from fareloom.scale.parallel import run_concurrently
from fareloom.sources import folders
from fareloom.sources.commits import MergedTable
from fareloom.sources.schemas import DATE, INT, SERIES_KEY, STRING, build_schema
from fareloom.sources.tables import Position

ROUTE_MONTHLY_SCHEMA = build_schema(SERIES_KEY, TOTALS_SCHEMA, day_bits=INT, month=DATE)
REGION_DAILY_SCHEMA = build_schema(
    TOTALS_SCHEMA, region=STRING, fetch_date=DATE, days_ahead=INT, month=DATE
)


class RollUps:
    """The ``monthly`` totals per route and ``regional`` totals per day, stored in one folder.

    Both are partitioned by month. A partition is always fully recomputed from its daily totals, so
    late-arriving fares, corrections and repeated refreshes need no special handling.
    """

    def __init__(self, summary: MergedTable, folder: str) -> None:
        self.summary = summary
        self.monthly = MergedTable(
            summary.spark, f"{folder}/route_months", ROUTE_MONTHLY_SCHEMA, "month"
        )
        self.regional = MergedTable(
            summary.spark, f"{folder}/region_days", REGION_DAILY_SCHEMA, "month"
        )

    def refresh(
        self, routes: DataFrame, routes_version: list, daily: DataFrame | None = None
    ) -> None:
        """Refresh both rollups from the summary. Route changes recompute only the regional totals.

        Pass the full summary as ``daily`` if it is already loaded, to avoid listing its files again.
        """
        aggregate_by_region = partial(regional_days, routes=routes)
        actions = [
            partial(self._restate, self.monthly, monthly_totals, daily),
            partial(
                self._restate, self.regional, aggregate_by_region, daily, routes_version
            ),
        ]
        run_concurrently(self.summary.spark, actions)

    def _restate(
        self,
        table: MergedTable,
        aggregate: Callable[[DataFrame], DataFrame],
        daily: DataFrame | None,
        routes_version: list | None = None,
    ) -> None:
        """Overwrite stale month partitions, recording the input versions in the same commit."""
        previous = table.last_note()
        current = {"fares": self.summary.last_note(), "routes": routes_version}
        if previous == current:
            return
        days = self.summary.partitions()
        if (
            previous
            and previous["routes"] == routes_version
            and _can_advance_to(previous["fares"], current["fares"])
        ):
            stale_months = set(
                map(_truncate_to_month, self._days_changed_after(previous["fares"]))
            )
        else:
            stale_months = {*map(_truncate_to_month, days), *table.partitions()}
        if daily is None:
            source_df = self.summary.read(
                {day for day in days if _truncate_to_month(day) in stale_months}
            )
        else:
            source_df = daily.filter(
                month().cast("string").isin(stale_months) | month().isNull()
            )
        totals = aggregate(source_df)
        if "month" not in totals.columns:
            totals = totals.select("*", month())
        table.replace(totals, partitions=stale_months, note=current)

    def _days_changed_after(self, position: list) -> set[str]:
        """Return dates changed after a fares position. Unlike commit numbers, it survives summary rebuilds."""
        spark, days = self.summary.spark, set()
        for folder in map(self.summary.commit_folder, reversed(self.summary.commits())):
            if _can_advance_to(folders.read_metadata(spark, folder), position):
                break
            days.update(folders.list_partition_values(spark, folder, "fetch_date"))
        return days


def _can_advance_to(earlier: list | None, later: list | None) -> bool:
    return bool(earlier and later) and Position(*earlier).leads_to(Position(*later))


def _truncate_to_month(day: str) -> str:
    return f"{day.rpartition('-')[0]}-01"
