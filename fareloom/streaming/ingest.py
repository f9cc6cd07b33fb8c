"""Incremental ingestion job for collected responses."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from fareloom.functions.money import to_dollars
from fareloom.jobs.collect import ingest
from fareloom.operators.currency import resolve_fx_rates
from fareloom.operators.history import roll_up, with_fetch_date
from fareloom.settings import DEFAULT_RULES, IngestRules
from fareloom.sources import folders
from fareloom.sources.footers import require_columns
from fareloom.sources.schemas import RESPONSES
from fareloom.sources.store import FareStore
from fareloom.sources.tables import LANDING_SCHEMAS, Tables
from fareloom.streaming.base import StreamJob
from fareloom.streaming.deliveries import Delivery, LandingZone, batch_deliveries

logger = logging.getLogger(__name__)


class IncrementalIngest(StreamJob):
    """Ingest a stream of responses into a data folder's fares table and fetch log.

    Runs and FX quotes are reloaded from ``rates_folder`` for every batch, so a long-running job
    picks up new ones. ``ingest`` is idempotent, so replays and duplicate deliveries are safe.

    A file with a missing column fails its batch before anything is written. The batch can be
    retried once the file has been replaced or removed.
    """

    inputs = tuple(RESPONSES.names)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rates_folder: str,
        rules: IngestRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.store = FareStore(spark, folder)
        self.rate_tables = Tables(spark, rates_folder, strict=True)
        self.rules = rules

    def take_landed(
        self,
        landing_folder: str,
        files_per_batch: int | None = None,
        rescan: bool = False,
        marker: str | None = None,
    ) -> int:
        """Ingest the files that have landed since the last run, then stop and return their count.

        Completed deliveries are skipped unless ``rescan`` is set, and each stream tracks only the
        files it reads, so a run checks just the names and modification times of old deliveries.
        If folders have no modification time, set ``marker`` to the name of the file that the
        collector updates after each write.

        A failed delivery does not block the others: its error is raised after they are ingested.
        """
        landing = LandingZone(
            self.spark, landing_folder, f"{self.folder}/_progress", marker
        )
        n_ingested, failures = 0, []
        for delivery_batch in batch_deliveries(
            landing.waiting(rescan), files_per_batch
        ):
            pending = [delivery_batch]
            while pending:
                chunk = pending.pop()
                try:
                    n_ingested += self._take(landing, chunk, files_per_batch)
                except StreamingQueryException as exc:
                    if len(chunk) > 1:
                        pending += [chunk[len(chunk) // 2 :], chunk[: len(chunk) // 2]]
                    else:
                        logger.error("could not take the delivery %s", chunk[0].path)
                        failures.append(exc)
        logger.info("took %d new files from %s", n_ingested, landing_folder)
        if failures:
            raise failures[0]
        return n_ingested

    def _take(
        self,
        landing: LandingZone,
        deliveries: list[Delivery],
        files_per_batch: int | None,
    ) -> int:
        """Stream the deliveries' new files, write their receipts, then discard the checkpoint."""
        checkpoint = landing.checkpoint_of(deliveries)
        n_files = sum(len(d.new) for d in deliveries)
        if n_files:
            folders.make_own_folder(self.spark, checkpoint)
            self.catch_up(
                landing.stream(deliveries, RESPONSES, files_per_batch),
                checkpoint=checkpoint,
            )
        for delivery in deliveries:
            landing.sign(delivery)
        if n_files:
            folders.retire(self.spark, checkpoint)
        return n_files

    def _ingest(self, responses: DataFrame, _batch_id: int) -> None:
        with folders.temporary_folder(self.spark) as folder:
            file_dates = (
                with_fetch_date(responses).select("file", "fetch_date").distinct()
            )
            staged_file_dates = folders.stage(file_dates, folder)
            require_columns(
                staged_file_dates.select("file"), LANDING_SCHEMAS["responses"]
            )
            tables = self.rate_tables
            run_rates = resolve_fx_rates(
                tables.runs, tables.fx_quotes, self.rules.fallback_rates
            )
            ingest(responses, run_rates, self.store, self.rules, staged_file_dates)

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        responses = stream.select(
            *self.inputs, col("_metadata.file_path").alias("file")
        )
        return responses.writeStream.foreachBatch(self._ingest)

    def read(self) -> DataFrame:
        """Return each logged request with the count and USD total of its stored fares."""
        fare_totals = roll_up(self.store.fares.read(), "request_id")
        logged_requests = self.store.log.read().dropna(subset="request_id")
        return logged_requests.join(fare_totals, "request_id", "left").select(
            "request_id",
            "status",
            "n_records",
            zeroifnull("n_rows").alias("n_stored"),
            to_dollars(zeroifnull("sum_cents")).alias("sum_usd"),
        )
